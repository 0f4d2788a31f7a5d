-- uses: quote_facts
SELECT offer.*, created_at, shop_date_time, final_price, quotes_seen
FROM (SELECT min(quote_no) AS quote_no, count(*) AS quotes_seen FROM quote_facts GROUP BY offer)
JOIN quote_facts USING (quote_no)
