-- uses: quote_facts, live_branches
WITH watched AS (
    SELECT DISTINCT ycpr_country AS country, lengths.ycpr_lor AS rental_days,
        classes.ycpr_crs AS crs
    FROM (FROM price_monitoring WHERE list_name = 'lor' AND ycpr_lor IS NOT NULL) AS lengths
    JOIN (FROM price_monitoring WHERE list_name = 'crs' AND ycpr_crs IS NOT NULL) AS classes
        USING (ycpr_country)
),
fresh AS (
    SELECT DISTINCT quote_no, brnc_country_code_iso AS country, rental_days, mapped_crs AS crs,
        competitor, brnc_code, shop_date_time
    FROM quote_facts
    JOIN live_branches ON brnc_code = station_code
    WHERE folder_date BETWEEN '2024-12-24' AND '2025-01-08' AND pickup_date_time >= '2025-01-08'
)
SELECT country, rental_days, crs,
    count(quote_no) AS quotes,
    count(DISTINCT competitor) AS sellers,
    count(DISTINCT brnc_code) AS stations,
    max(shop_date_time) AS last_seen
FROM watched
LEFT JOIN fresh USING (country, rental_days, crs)
GROUP BY country, rental_days, crs
