-- uses: quote_places
SELECT * EXCLUDE (quote_no) FROM quote_places
