-- uses: full_mart_rows
SELECT mart.*
FROM full_mart_rows AS mart
JOIN price_monitoring AS lengths
    ON lengths.list_name = 'lor' AND lengths.ycpr_country = brnc_handover_country
    AND lengths.ycpr_lor = ycpr_rental_days
JOIN price_monitoring AS classes
    ON classes.list_name = 'crs' AND classes.ycpr_country = brnc_handover_country
    AND classes.ycpr_crs = ycpr_crs_mapped
