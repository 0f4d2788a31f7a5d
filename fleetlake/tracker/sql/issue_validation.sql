WITH counted AS (
    SELECT fetch_seq, board_id, issue_id,
        unnest([
            'summary', 'project', 'name', 'priority_id', 'environment', 'histories',
            'history_created'
        ]) AS rule_name,
        unnest([
            if(fields.summary IS NULL, 1, 0),
            if(fields.project.key IS NULL, 1, 0),
            len([
                thing FOR thing IN list_concat(
                    [fields.issuetype, fields.resolution, fields.status, fields.priority],
                    fields.components, fields.fix_versions
                )
                IF thing IS NOT NULL AND thing.name IS NULL
            ]),
            if(fields.priority IS NOT NULL AND fields.priority.id IS NULL, 1, 0),
            if(fields.customfield_11115 IS NOT NULL
                AND fields.customfield_11115.value IS NULL, 1, 0),
            if(changelog IS NOT NULL AND changelog.histories IS NULL, 1, 0),
            len([history FOR history IN changelog.histories IF history.created IS NULL])
        ]) AS violations
    FROM (SELECT *, issue_fields AS fields FROM issues)
)
SELECT fetch_seq, rule_name, board_id, issue_id, violations FROM counted WHERE violations > 0
