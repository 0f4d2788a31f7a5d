-- uses: quote_facts, live_branches
SELECT quote_no,
    station_code AS brnc_handover_code,
    brnc_code || ' ' || brnc_name AS brnc_handover_name,
    brnc_country_code_iso AS brnc_handover_country,
    brnc_region_code AS brnc_handover_region_code,
    brnc_region_code || ' ' || brnc_region AS brnc_handover_region,
    brnc_pool_code AS brnc_handover_pool_code,
    brnc_pool_code || ' ' || brnc_pool_name AS brnc_handover_pool,
    return_station AS brnc_return_code,
    if(station_code = return_code, 'N', 'Y') AS brnc_one_way,
    point_of_sales AS ycpr_posl_country_code,
    if(point_of_sales = brnc_country_code_iso
        OR (point_of_sales = 'FR' AND brnc_country_code_iso = 'MC'),
        'Domestic', 'Inbound') AS ycpr_domestic_inbound
FROM quote_facts
LEFT JOIN live_branches ON brnc_code = station_code
