-- uses: quote_facts
SELECT competitor, mapped_scrs,
    ((pickup_date_time::DATE - shop_date_time::DATE) // 7)::INTEGER AS lead_week,
    count(*) AS quotes,
    avg(euro_price / rental_days) AS mean_rate,
    median(euro_price / rental_days) AS median_rate
FROM quote_facts
WHERE euro_price > 0 AND rental_days > 0 AND pickup_date_time::DATE >= shop_date_time::DATE
GROUP BY competitor, mapped_scrs, lead_week
