-- uses: log_items
SELECT fetch_seq, happened, from_string AS from_status, to_string AS to_status,
    row_number() OVER (PARTITION BY fetch_seq ORDER BY log_no) AS move_no
FROM log_items
WHERE field = 'status' AND from_string IS DISTINCT FROM to_string
