-- uses: file_columns
SELECT object_key, dataset, string_agg(column_name, ',' ORDER BY column_name) AS repair_columns,
    count(*) AS column_count, size_bytes
FROM (
    FROM file_columns
    QUALIFY count(DISTINCT column_type) OVER (PARTITION BY dataset, column_name) > 1
)
WHERE column_type != 'string'
GROUP BY ALL
