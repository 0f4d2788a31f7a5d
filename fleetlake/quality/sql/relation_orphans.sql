-- uses: quote_facts, live_branches, offering_records
WITH children AS (
    SELECT 'quote_branch' AS relation_name, pickup_station AS stored,
        (SELECT count(*) FROM live_branches WHERE brnc_code = station_code) AS parents
    FROM quote_facts
    UNION ALL
    SELECT 'quote_group', mapped_crs,
        (SELECT count(*) FROM vehicle_groups WHERE sys_deleted_flg = 0 AND vhgr_crs = mapped_crs)
    FROM competitor_prices
    UNION ALL
    SELECT 'issue_board', board_id::VARCHAR,
        (SELECT count(*) FROM boards WHERE boards.board_id = issues.board_id)
    FROM issues
    UNION ALL
    SELECT 'issue_epic', epic_key, (SELECT count(*) FROM issues WHERE issue_key = epic_key)
    FROM (SELECT issue_fields.customfield_10005 AS epic_key FROM issues)
    UNION ALL
    SELECT 'outage_offering', cmdb_ci, (SELECT count(*) FROM offering_records WHERE name = cmdb_ci)
    FROM outages
)
SELECT relation_name,
    count(parents) AS child_rows,
    count(parents) FILTER (stored IS NULL) AS null_keys,
    count(stored) FILTER (parents = 0) AS orphan_rows,
    count(DISTINCT stored) FILTER (parents = 0) AS orphan_keys,
    count(*) FILTER (parents > 1) AS ambiguous_rows
FROM unnest(['quote_branch', 'quote_group', 'issue_board', 'issue_epic', 'outage_offering'])
    AS relations(relation_name)
LEFT JOIN children USING (relation_name)
GROUP BY relation_name
