-- uses: issue_facts
SELECT fetch_seq, board_id, issue_id, issue_fields.status.name AS status_name,
    if(is_kanban, 2, 1) AS load_no
FROM issue_facts LEFT JOIN boards USING (board_id)
WHERE load_no = 1 OR (last_on_board AND issue_fields.resolution.name IS NULL)
