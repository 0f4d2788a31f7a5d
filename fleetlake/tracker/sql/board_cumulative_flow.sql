-- uses: copy_stays
SELECT board_id, status_name, moment::DATE AS flow_date, count(DISTINCT issue_id) AS issue_count
FROM copy_stays
JOIN generate_series(TIMESTAMP '2024-01-09', TIMESTAMP '2025-01-08', INTERVAL 1 DAY) AS days(moment)
    ON stay_from <= moment AND moment < if(is_last, 'infinity'::TIMESTAMP, stay_to)
WHERE last_on_board
GROUP BY ALL
