-- Every issue copy with its readable times and its flattened change log.
WITH shape AS (SELECT '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d\.\d{1,6})(Z|\+0000)$' AS timed)
SELECT issues.*,
    try_cast(regexp_extract(issue_fields.created, timed, 1) AS TIMESTAMP) AS created,
    try_cast(regexp_extract(issue_fields.updated, timed, 1) AS TIMESTAMP) AS updated,
    try_cast(regexp_extract(issue_fields.resolutiondate, timed, 1) AS TIMESTAMP) AS resolved_at,
    [try_cast(regexp_extract(history.created, timed, 1) AS TIMESTAMP)
        FOR history IN changelog.histories] AS history_times,
    try_cast(regexp_extract(issue_fields.status.id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS status_id,
    issue_fields.customfield_10002 AS points,
    fetch_seq = max(fetch_seq) OVER (PARTITION BY board_id, issue_id) AS last_on_board,
    fetch_seq = max(fetch_seq) OVER (PARTITION BY issue_id) AS last_anywhere
FROM issues, shape
