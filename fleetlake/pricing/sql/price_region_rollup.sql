-- uses: quote_facts, live_branches
WITH places AS (
    SELECT DISTINCT ON (brnc_code) brnc_code, brnc_country_code_iso AS country,
        brnc_region_code AS region_code, brnc_pool_code AS pool_code
    FROM live_branches
    ORDER BY country NULLS LAST, region_code NULLS LAST, pool_code NULLS LAST
)
SELECT (3 - grouping(country) - grouping(region_code) - grouping(pool_code))::INTEGER AS depth,
    country, region_code, pool_code,
    count(*) AS quotes,
    count(DISTINCT pickup_station) AS stations,
    avg(euro_price / rental_days) FILTER (competitor = 'Ownbrand') AS own_rate,
    avg(euro_price / rental_days) FILTER (competitor != 'Ownbrand') AS rival_rate
FROM quote_facts
LEFT JOIN places ON brnc_code = station_code
WHERE euro_price > 0 AND rental_days > 0
GROUP BY ROLLUP (country, region_code, pool_code)
HAVING count(*) > 0
