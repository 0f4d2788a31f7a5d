-- uses: object_facts
WITH dated AS (
    SELECT object_key AS source_key,
        regexp_extract(file_name, '\d{4}_\d\d_\d\d') AS written,
        try_cast(replace(written, '_', '-') AS DATE) AS named,
        CASE WHEN named BETWEEN '0001-01-01' AND '9999-12-30' THEN
            top_folder || '/year=' || year(named + 1) || strftime(named + 1, '/month=%m/day=%d/')
                || file_name
        END AS target_key
    FROM object_facts
    WHERE kind = 'input'
)
SELECT source_key,
    CASE
        WHEN written = '' THEN 'no_date'
        WHEN target_key IS NULL THEN 'bad_date'
        WHEN target_key IN (SELECT object_key FROM lake_files WHERE bucket_name = 'inbound')
            THEN 'exists'
        ELSE 'move'
    END AS outcome,
    target_key
FROM dated
