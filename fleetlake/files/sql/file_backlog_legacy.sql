-- uses: object_facts
WITH based AS (
    SELECT *, string_split(string_split(object_key, '.')[1], '/')[-1] AS base_name FROM object_facts
)
SELECT object_key, feed, base_name, size_bytes,
    row_number() OVER (PARTITION BY feed ORDER BY object_key) AS queue_no,
    to_json({
        Records: [{s3: {bucket: {name: 'legacy-in'}, object: {key: object_key, size: size_bytes}}}]
    })::VARCHAR AS event_json
FROM based
WHERE bucket_name = 'legacy-in' AND size_bytes > 0 AND last_modified >= '2023-11-01'
    AND [feed, base_name] NOT IN (
        SELECT [feed, replace(base_name, '-' || string_split(base_name, '-')[-1], '')]
        FROM based WHERE bucket_name = 'legacy-out'
    )
