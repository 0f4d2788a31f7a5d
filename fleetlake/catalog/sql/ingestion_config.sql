-- uses: catalog_records, catalog_columns
SELECT database_name, table_name, place::INTEGER AS field_index, column_name AS field_name,
    column_type AS field_type
FROM (
    SELECT database_name, table_name, max(record_no) AS record_no
    FROM catalog_records
    WHERE database_name IS NOT NULL AND table_name IS NOT NULL
    GROUP BY ALL
)
JOIN catalog_columns USING (record_no)
