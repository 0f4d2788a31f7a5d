-- uses: usable_sprints, issue_facts, log_items
WITH days AS (
    SELECT board_id, sprint_id,
        unnest(generate_series(
            times[1]::DATE, least(coalesce(times[4], times[2])::DATE, DATE '2025-01-08'),
            INTERVAL 1 DAY
        ))::DATE AS burn_date
    FROM (
        FROM usable_sprints WHERE board_id IS NOT NULL
        QUALIFY record_no = max(record_no) OVER (PARTITION BY board_id, sprint_id)
    )
    WHERE coalesce(times[4], times[2]) IS NOT NULL
),
changes AS (
    SELECT board_id, issue_id, points, resolved_at, happened, log_no,
        [try_cast(regexp_extract(piece, '^ *([+-]?\d+) *$', 1) AS BIGINT)
            FOR piece IN string_split(coalesce(to_value, ''), ',')] AS sprint_ids
    FROM issue_facts JOIN log_items USING (fetch_seq)
    WHERE last_on_board AND field = 'Sprint' AND happened IS NOT NULL
),
standings AS (
    SELECT board_id, sprint_id, burn_date, issue_id, points,
        coalesce(resolved_at >= burn_date + 1, true) AS is_open,
        coalesce(arg_max(list_contains(sprint_ids, sprint_id), (happened, log_no))
            FILTER (happened < burn_date + 1), false) AS is_member,
        coalesce(arg_max(list_contains(sprint_ids, sprint_id), (happened, log_no))
            FILTER (happened < burn_date), false) AS was_member
    FROM days LEFT JOIN changes USING (board_id)
    GROUP BY board_id, sprint_id, burn_date, issue_id, points, resolved_at
)
SELECT board_id, sprint_id, burn_date,
    count(*) FILTER (is_member) AS members,
    count(*) FILTER (is_member AND is_open) AS open_issues,
    coalesce(sum(points) FILTER (is_member), 0) AS scope_points,
    coalesce(sum(points) FILTER (is_member AND is_open), 0) AS open_points,
    count(*) FILTER (is_member AND NOT was_member) AS added,
    count(*) FILTER (was_member AND NOT is_member) AS removed
FROM standings
GROUP BY board_id, sprint_id, burn_date
