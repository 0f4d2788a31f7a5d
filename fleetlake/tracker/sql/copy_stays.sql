-- The stays of every issue copy, with working days counted date by date.
-- uses: issue_facts, status_moves
WITH entries AS (
    SELECT fetch_seq, 1 AS stay_no, from_status AS status_name, created AS stay_from
    FROM status_moves JOIN issue_facts USING (fetch_seq)
    WHERE move_no = 1
    UNION ALL
    SELECT fetch_seq, move_no + 1, to_status, happened FROM status_moves
),
stays AS (
    SELECT *, lead(stay_from) OVER in_log AS stay_to, lead(stay_no) OVER in_log IS NULL AS is_last
    FROM entries
    WINDOW in_log AS (PARTITION BY fetch_seq ORDER BY stay_no)
)
SELECT stays.*, board_id, issue_id, last_on_board,
    floor((epoch_us(stay_to) - epoch_us(stay_from)) / 86400e6)::BIGINT AS elapsed_days,
    len([day FOR day IN range(stay_from::DATE, stay_to::DATE, INTERVAL 1 DAY) IF isodow(day) < 6])
        - len([day FOR day IN range(stay_to::DATE + 1, stay_from::DATE + 1, INTERVAL 1 DAY)
            IF isodow(day) < 6]) AS working_days
FROM stays
JOIN issue_facts USING (fetch_seq)
