-- uses: quote_facts
WITH covered AS (
    SELECT *, if(regexp_full_match(protection, ' *\+?0*1 *'), 'Inclusive', 'Exclusive') AS cover
    FROM quote_facts
)
SELECT quote_no,
    competitor AS ycpr_competitor,
    mapped_crs AS ycpr_crs_mapped,
    channel AS ycpr_gds,
    if(coalesce(competitor, 'Ownbrand') = 'Ownbrand', cover, 'Competitors') AS ycpr_protection_own,
    if(competitor IS DISTINCT FROM 'Ownbrand', cover, competitor) AS ycpr_protection_competitors,
    try_cast(final_price::VARCHAR AS DECIMAL(10, 2)) AS ycpr_final_price,
    coalesce(converted_currency, original_currency) AS ycpr_final_currency,
    CASE
        WHEN suffix(mapped_crs, 'E') OR (
            mapped_crs[4] = 'C'
            -- Class codes that end in C although their vehicles are not electric.
            AND mapped_crs NOT IN ('CCCC', 'FCCC', 'PCCC', 'CDHC', 'SFAC', 'SPAC', 'LFAC', 'XFAC')
        ) THEN 'E'
        WHEN mapped_crs[4] = 'H' THEN 'H'
        ELSE 'O'
    END AS vhcl_electric,
    if(vhgr_type_code IN ('P', 'B', 'M') OR (vhgr_type_code = 'T' AND mapped_crs != 'P'),
        'C&B', 'V&T') AS ycpr_vehicle_type,
    rental_days AS ycpr_rental_days,
    try_cast(regexp_extract(original_mileage, '^ *([+-]?\d+) *$', 1) AS BIGINT)
        AS ycpr_mileage_original
FROM covered
LEFT JOIN (FROM vehicle_groups WHERE sys_deleted_flg = 0) ON vhgr_crs = mapped_crs
