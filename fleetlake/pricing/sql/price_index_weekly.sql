-- uses: price_position, live_branches
SELECT country,
    date_trunc('week', pickup_date_time)::DATE AS week_start,
    count(*) AS markets,
    count(*) FILTER (own_rank = 1) AS cheapest_markets,
    100 * geomean(own_price / rival_price) AS price_index
FROM price_position
LEFT JOIN (SELECT DISTINCT brnc_code, brnc_country_code_iso AS country FROM live_branches)
    ON brnc_code = try_cast(regexp_extract(pickup_station, '^ *([+-]?\d+) *$', 1) AS INTEGER)
WHERE rival_price IS NOT NULL AND pickup_date_time IS NOT NULL
GROUP BY country, week_start
