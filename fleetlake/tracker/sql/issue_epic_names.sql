SELECT issue.fetch_seq, issue.issue_id,
    issue.issue_fields.customfield_10005 AS epic_key,
    if(epic_key IS NULL, issue.issue_fields.customfield_10006, epic.issue_fields.customfield_10006)
        AS epic_name,
    CASE WHEN epic_key IS NULL THEN 'own' WHEN epic.fetch_seq IS NULL THEN 'missing' ELSE 'epic' END
        AS name_source
FROM issues AS issue
LEFT JOIN (
    FROM issues QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY issue_key)
) AS epic ON epic.issue_key = issue.issue_fields.customfield_10005
