-- uses: quote_facts
SELECT offer.*, created_at, shop_date_time, final_price, shop_detail, original_sample_vehicle,
    rate_level
FROM quote_facts
WHERE quote_no IN (SELECT min(quote_no) FROM quote_facts GROUP BY offer)
