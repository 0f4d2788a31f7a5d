-- uses: issue_facts
WITH timed AS (
    SELECT board_id, date_trunc('month', resolved_at)::DATE AS resolved_month, points,
        len([day FOR day IN range(created::DATE, resolved_at::DATE, INTERVAL 1 DAY)
            IF isodow(day) < 6]) AS days
    FROM issue_facts
    WHERE last_on_board AND resolved_at >= created
)
SELECT board_id, resolved_month,
    count(*) AS resolved,
    coalesce(sum(points), 0) AS story_points,
    list_sort(list(days))[(50 * count(*) + 99) // 100] AS median_days,
    list_sort(list(days))[(85 * count(*) + 99) // 100] AS p85_days,
    max(days) AS max_days
FROM timed
GROUP BY board_id, resolved_month
