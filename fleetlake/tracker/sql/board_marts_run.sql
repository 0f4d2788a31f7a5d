-- uses: issue_facts, issue_scope, issue_validation, issue_epic_names, status_columns
-- uses: copy_sprints, copy_stays, usable_sprints
WITH accepted AS (
    SELECT fetch_seq, board_id, issue_id, epic_name, column_name,
        fetch_seq = max(fetch_seq) OVER (PARTITION BY board_id, issue_id) AS is_latest
    FROM issue_facts
    JOIN issue_epic_names USING (fetch_seq, issue_id)
    LEFT JOIN status_columns USING (board_id, status_id)
    SEMI JOIN issue_scope USING (fetch_seq)
    ANTI JOIN issue_validation USING (fetch_seq)
),
entries AS (
    SELECT board_id, 'sprint' AS kind FROM usable_sprints
    UNION ALL BY NAME
    SELECT board_id, 'bridge' AS kind FROM accepted JOIN copy_sprints USING (fetch_seq)
        WHERE is_latest
    UNION ALL BY NAME
    SELECT board_id, 'issue' AS kind, epic_name, column_name FROM accepted
    UNION ALL BY NAME
    SELECT board_id, 'stay' AS kind, working_days AS days
    FROM accepted JOIN copy_stays USING (fetch_seq, board_id) WHERE is_latest
    UNION ALL BY NAME
    SELECT board_id, 'rejected' AS kind FROM issue_scope
        SEMI JOIN issue_validation USING (fetch_seq)
)
SELECT board_id,
    count(*) FILTER (kind = 'sprint') AS sprint_rows,
    count(*) FILTER (kind = 'bridge') AS bridge_rows,
    count(*) FILTER (kind = 'issue') AS issue_rows,
    count(*) FILTER (kind = 'stay') AS history_rows,
    count(epic_name) AS with_epic_name,
    count(column_name) AS with_column,
    coalesce(sum(days), 0)::BIGINT AS working_days,
    count(*) FILTER (kind = 'rejected') AS rejected_issues
FROM boards LEFT JOIN entries USING (board_id)
GROUP BY board_id
