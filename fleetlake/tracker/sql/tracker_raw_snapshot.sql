SELECT fetch_seq, board_id, issue_id, issue_key, issue_fields.summary AS summary,
    issue_fields.customfield_10002 AS story_points,
    len(issue_fields.labels)::INTEGER AS label_count,
    len(changelog.histories)::INTEGER AS history_count,
    coalesce(list_sum([len(history.items) FOR history IN changelog.histories]), 0)::BIGINT
        AS item_count
FROM issues
