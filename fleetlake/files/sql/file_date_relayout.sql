-- uses: object_facts
WITH dated AS (
    SELECT *, try_cast(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE) AS target_date
    FROM object_facts
    WHERE bucket_name = 'processed' AND size_bytes > 0
)
SELECT object_key AS source_key,
    top_folder || '/year=' || year(target_date) || strftime(target_date, '/month=%m/day=%d/')
        || file_name AS target_key,
    target_date, size_bytes
FROM dated
WHERE year(target_date) > 0
    AND target_key NOT IN (SELECT object_key FROM lake_files WHERE bucket_name = 'processed')
