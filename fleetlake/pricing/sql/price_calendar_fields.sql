-- uses: quote_calendar
SELECT * EXCLUDE (quote_no) FROM quote_calendar
