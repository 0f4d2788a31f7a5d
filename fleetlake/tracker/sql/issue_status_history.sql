-- uses: copy_stays
SELECT issue_id AS efsc_id, board_id AS efsc_board_id, status_name AS efsc_status_name,
    stay_from AS efsc_from_datm, stay_to AS efsc_to_datm, elapsed_days AS efsc_work_in_days,
    working_days AS efsc_work_in_days_weekend_excluded
FROM copy_stays
WHERE last_on_board
