-- uses: usable_sprints, issue_facts, copy_sprints
WITH members AS (
    SELECT board_id, sprint_id, sprint_name, issue_id, points, is_active,
        resolved_at BETWEEN times[1] AND coalesce(times[4], times[2]) AS is_completed
    FROM (
        FROM usable_sprints WHERE board_id IS NOT NULL
        QUALIFY record_no = max(record_no) OVER (PARTITION BY board_id, sprint_id)
    )
    LEFT JOIN (FROM issue_facts JOIN copy_sprints USING (fetch_seq) WHERE last_on_board)
        USING (board_id, sprint_id)
)
SELECT board_id, sprint_id, sprint_name,
    count(issue_id) AS members,
    count(*) FILTER (is_completed) AS completed,
    count(*) FILTER (NOT is_active) AS carried_over,
    coalesce(sum(points), 0) AS planned_points,
    coalesce(sum(points) FILTER (is_completed), 0) AS completed_points
FROM members
GROUP BY board_id, sprint_id, sprint_name
