-- uses: readable_files, catalog_records, catalog_columns
WITH newest AS (
    SELECT DISTINCT ON (dataset) dataset, footer,
        (SELECT max(record_no) FROM catalog_records WHERE table_name = dataset) AS record_no
    FROM readable_files
    ORDER BY last_modified DESC, object_key
),
in_file AS (
    SELECT dataset, lower(entry.name) AS column_name, arg_max(entry.type, place) AS new_type
    FROM (SELECT dataset, unnest(footer) AS entry, generate_subscripts(footer, 1) AS place
        FROM newest)
    WHERE entry.name IS NOT NULL AND entry.type IS NOT NULL
    GROUP BY ALL
),
in_catalog AS (
    SELECT dataset, lower(column_name) AS column_name, arg_max(column_type, place) AS old_type
    FROM newest JOIN catalog_columns USING (record_no)
    WHERE column_name IS NOT NULL AND column_type IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, column_name,
    CASE
        WHEN record_no IS NULL THEN 'create'
        WHEN old_type IS NULL THEN 'add'
        WHEN new_type IS NULL THEN 'log'
        ELSE 'change'
    END AS change_kind,
    old_type, new_type
FROM in_file FULL JOIN in_catalog USING (dataset, column_name) JOIN newest USING (dataset)
WHERE old_type IS DISTINCT FROM new_type
