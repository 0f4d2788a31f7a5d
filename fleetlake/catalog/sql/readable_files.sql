-- uses: object_facts
SELECT object_key, top_folder AS dataset, size_bytes, last_modified, footer,
    day_folder.y || day_folder.m || day_folder.d AS date_text,
    row_number() OVER (PARTITION BY dataset ORDER BY date_text, object_key) AS file_no
FROM object_facts
WHERE bucket_name = 'lake' AND size_bytes > 0 AND footer IS NOT NULL
