-- uses: delivered_records
SELECT record_no, board_id,
    try_cast(regexp_extract(record ->> 'id', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS sprint_id,
    record ->> 'name' AS sprint_name,
    [
        try_cast(regexp_extract(
            written, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d\.\d{1,6})(Z|\+0000)$', 1
        ) AS TIMESTAMP)
        FOR written IN json_extract_string(
            record, ['startDate', 'endDate', 'activatedDate', 'completeDate']
        )
    ] AS times
FROM delivered_records
WHERE endpoint = 'sprints' AND sprint_id IS NOT NULL AND sprint_name IS NOT NULL
