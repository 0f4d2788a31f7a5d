-- uses: issue_facts, status_moves
SELECT board_id, from_status, to_status,
    count(*) AS moves,
    count(DISTINCT issue_id) AS issue_count,
    count(*) / sum(count(*)) OVER (PARTITION BY board_id, from_status) AS share
FROM status_moves JOIN issue_facts USING (fetch_seq)
WHERE last_on_board
GROUP BY board_id, from_status, to_status
