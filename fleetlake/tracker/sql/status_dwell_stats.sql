-- uses: copy_stays
WITH stays AS (
    SELECT board_id, status_name, issue_id, working_days AS days,
        CASE WHEN stay_to >= stay_from THEN (epoch_us(stay_to) - epoch_us(stay_from)) // 1000000 END
            AS seconds,
        count(*) OVER (PARTITION BY board_id, status_name, issue_id) AS visits
    FROM copy_stays
    WHERE last_on_board
)
SELECT board_id, status_name,
    count(*) AS stays,
    count(DISTINCT issue_id) AS issue_count,
    count(DISTINCT issue_id) FILTER (visits > 1) AS returning_issues,
    count(seconds) AS measured,
    coalesce(sum(days) FILTER (seconds IS NOT NULL), 0)::BIGINT AS working_days,
    list(seconds ORDER BY seconds NULLS LAST)[(50 * measured + 99) // 100] AS median_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(90 * measured + 99) // 100] AS p90_seconds
FROM stays
GROUP BY board_id, status_name
