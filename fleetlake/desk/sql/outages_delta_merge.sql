-- uses: loadable_outages
WITH known AS (
    SELECT *, max(sys_mod_count) FILTER (sys_updated_on < '2025-01-07')
        OVER (PARTITION BY outage_number) AS stored_version
    FROM loadable_outages
    WHERE sys_updated_on < '2025-01-09'
)
SELECT DISTINCT ON (outage_number) * EXCLUDE (sys_updated_on, stored_version),
    CASE
        WHEN stored_version IS NULL THEN 'inserted'
        WHEN sys_mod_count > stored_version THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM known
ORDER BY sys_mod_count DESC
