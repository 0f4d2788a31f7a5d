-- uses: quote_facts
SELECT competitor, date_trunc('hour', shop_date_time) AS window_start,
    count(*) AS quotes,
    count(*) FILTER (final_price IS NULL OR final_price <= 0) AS unpriced,
    count(*) FILTER (created_at > shop_date_time + INTERVAL 24 HOURS) AS late,
    max(created_at) AS last_loaded
FROM quote_facts
WHERE shop_date_time IS NOT NULL
GROUP BY competitor, window_start
