WITH placed AS (
    SELECT *, regexp_extract(object_key, '^quotes/year=2025/month=01/day=0[78]/') AS refreshed
    FROM lake_files
)
SELECT object_key, size_bytes, 'kept' AS origin
FROM placed WHERE bucket_name = 'prices-dev' AND refreshed = ''
UNION ALL
SELECT object_key, size_bytes, 'copied'
FROM placed WHERE bucket_name = 'prices-prod' AND refreshed != ''
QUALIFY row_number() OVER (PARTITION BY refreshed ORDER BY object_key) <= 2
