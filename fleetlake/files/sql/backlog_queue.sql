-- uses: object_facts
SELECT object_key, feed, size_bytes,
    row_number() OVER (PARTITION BY feed ORDER BY object_key) AS queue_no,
    count(*) OVER (PARTITION BY feed) AS backlog_files
FROM object_facts
WHERE kind = 'input'
    AND [feed, stem] NOT IN (SELECT [feed, stem] FROM object_facts WHERE kind = 'output')
    AND object_key NOT IN (SELECT object_key FROM lake_files WHERE bucket_name = 'hold')
    AND (
        feed NOT IN (SELECT feed FROM object_facts WHERE kind = 'error')
        OR [feed, stem] IN (SELECT [feed, stem] FROM object_facts WHERE kind = 'error')
    )
