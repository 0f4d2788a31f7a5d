-- uses: issue_facts, issue_epic_names, status_columns, copy_sprints
WITH active AS (
    SELECT board_id, issue_id, sprint_id
    FROM issue_facts JOIN copy_sprints USING (fetch_seq)
    WHERE last_on_board AND is_active
),
listed AS (
    SELECT *, [
        CASE WHEN texts IS NOT NULL THEN coalesce(list_aggregate(texts, 'string_agg', ','), '') END
        FOR texts IN [
            issue_fields.labels,
            [nullif(part.name, '') FOR part IN issue_fields.components],
            [nullif(part.name, '') FOR part IN issue_fields.fix_versions]
        ]
    ] AS joined
    FROM issue_facts
)
SELECT issue_id AS edir_id,
    board_id AS edir_board_id,
    issue_fields.summary AS edir_summary,
    points AS edir_story_points,
    joined[1] AS edir_labels,
    joined[2] AS edir_components,
    issue_fields.issuetype.name AS edir_issue_type,
    if(issue_fields.flagged, 1, 0) AS edir_flagged,
    resolved_at AS edir_resolution_datm,
    issue_fields.resolution.name AS edir_resolution,
    issue_fields.status.name AS edir_status,
    column_name AS edir_column_name,
    issue_fields.customfield_11115.value AS edir_environment,
    created AS edir_created_datm,
    sprint_id AS edir_active_sprint_id,
    epic_name AS edir_epic_name,
    issue_fields.priority.name AS edir_priority_name,
    joined[3] AS edir_fix_versions,
    issue_fields.project.key AS edir_project_key
FROM listed
JOIN issue_epic_names USING (fetch_seq, issue_id)
LEFT JOIN status_columns USING (board_id, status_id)
LEFT JOIN active USING (board_id, issue_id)
