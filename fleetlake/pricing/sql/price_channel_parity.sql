-- uses: quote_facts
WITH pairs AS (
    SELECT offer.* EXCLUDE (channel), shop_date_time,
        min(euro_price) FILTER (channel = 'GDS') AS gds,
        min(euro_price) FILTER (channel != 'GDS') AS other
    FROM quote_facts
    WHERE shop_date_time IS NOT NULL
    GROUP BY ALL
)
SELECT competitor, point_of_sales,
    count(*) AS pairs,
    count(*) FILTER (gds > other) AS gds_dearer,
    count(*) FILTER (gds < other) AS gds_cheaper,
    count(*) FILTER (gds = other) AS same_price,
    avg(gds / other) AS mean_ratio
FROM pairs
WHERE gds IS NOT NULL AND other IS NOT NULL
GROUP BY competitor, point_of_sales
