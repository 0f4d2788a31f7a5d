-- uses: role_map, catalog_records
SELECT role_name, database_name, table_name, count(*) AS grant_lines, min(line_no) AS first_line,
    first(business_area ORDER BY line_no) AS business_area
FROM role_map
JOIN (SELECT DISTINCT lower(database_name) AS database_name, table_name FROM catalog_records)
    USING (database_name)
WHERE role_name != '' AND database_name != '' AND table_name IS NOT NULL
GROUP BY role_name, database_name, table_name
