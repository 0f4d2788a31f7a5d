-- uses: issue_facts, copy_sprints
SELECT board_id, issue_id AS edir_id, sprint_id AS edsr_id
FROM issue_facts JOIN copy_sprints USING (fetch_seq)
WHERE last_on_board
