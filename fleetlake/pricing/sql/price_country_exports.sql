-- uses: limited_mart_rows
SELECT brnc_handover_country AS country,
    count(*) AS row_count,
    count(DISTINCT brnc_handover_code) AS stations,
    coalesce(sum(ycpr_final_price) * 100, 0)::BIGINT AS price_cents,
    min(ycpr_handover_datm) AS first_pickup,
    max(ycpr_handover_datm) AS last_pickup
FROM limited_mart_rows
GROUP BY country
