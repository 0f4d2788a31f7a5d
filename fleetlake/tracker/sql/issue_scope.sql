-- uses: issue_facts
SELECT fetch_seq, board_id, issue_id, issue_fields.issuetype.name AS issue_type,
    greatest(created, updated) AS last_touched
FROM issue_facts JOIN boards USING (board_id)
WHERE issue_type IS NOT NULL AND NOT list_contains(excluded_task_types, issue_type)
    AND (created >= '2024-01-09' OR updated >= '2024-01-09')
