-- uses: board_layout
SELECT DISTINCT ON (board_id, status_id) board_id, column_no, board_column.name AS column_name,
    try_cast(regexp_extract(status.id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS status_id
FROM (SELECT *, unnest(board_column.statuses) AS status FROM board_layout)
WHERE status_id IS NOT NULL
ORDER BY column_no DESC
