WITH runs AS (
    SELECT DISTINCT crawl_id, crawler, start_time,
        date_sub('second', start_time, end_time) AS duration_seconds
    FROM crawl_runs
    WHERE run_state = 'COMPLETED' AND duration_seconds >= 0
)
SELECT *, avg(duration_seconds) OVER recent AS usual_seconds
FROM runs
WINDOW recent AS (
    PARTITION BY crawler ORDER BY start_time, crawl_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 10 AND 10 * duration_seconds > 3 * sum(duration_seconds) OVER recent
