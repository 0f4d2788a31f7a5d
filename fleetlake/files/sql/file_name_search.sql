-- uses: object_facts
SELECT object_key, file_name, row_number() OVER by_name AS list_no, size_bytes,
    (sum(size_bytes) OVER by_name)::BIGINT AS running_bytes
FROM object_facts
WHERE bucket_name = 'inbound' AND size_bytes > 0 AND last_modified >= '2023-11-01'
    AND regexp_matches(file_name, '_[Ll][Ii][Ss][Tt]_')
WINDOW by_name AS (ORDER BY file_name, object_key)
