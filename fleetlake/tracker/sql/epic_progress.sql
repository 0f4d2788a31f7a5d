-- uses: issue_facts, issue_epic_names
SELECT epic_key, epic_name,
    count(*) AS children,
    count(issue_fields.resolution.name) AS resolved,
    coalesce(sum(points), 0) AS total_points,
    coalesce(sum(points) FILTER (issue_fields.resolution.name IS NOT NULL), 0) AS resolved_points,
    min(created) AS first_created,
    max(resolved_at) AS last_resolved
FROM issue_facts JOIN issue_epic_names USING (fetch_seq)
WHERE last_anywhere AND epic_key IS NOT NULL
GROUP BY epic_key, epic_name
