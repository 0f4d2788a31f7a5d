-- uses: quote_labels
SELECT * EXCLUDE (quote_no) FROM quote_labels
