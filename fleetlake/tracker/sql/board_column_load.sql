-- uses: issue_facts, board_layout, status_columns
WITH places AS (
    SELECT board_id, column_no, board_column.name AS column_name FROM board_layout
    UNION ALL
    SELECT board_id, 0, NULL FROM boards
),
standing AS (
    SELECT board_id, coalesce(column_no, 0) AS column_no
    FROM issue_facts LEFT JOIN status_columns USING (board_id, status_id)
    WHERE last_on_board
)
SELECT board_id, column_no::INTEGER AS column_no, column_name,
    (SELECT count(*) FROM status_columns AS s
        WHERE s.board_id = p.board_id AND s.column_no = p.column_no) AS statuses,
    (SELECT count(*) FROM standing AS s
        WHERE s.board_id = p.board_id AND s.column_no = p.column_no) AS issue_count
FROM places AS p
