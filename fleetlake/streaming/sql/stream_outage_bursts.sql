-- uses: outage_facts
WITH spaced AS (
    SELECT cmdb_ci, began,
        began > lag(began) OVER (PARTITION BY cmdb_ci ORDER BY began) + INTERVAL 1 HOUR
            AS after_pause
    FROM (SELECT DISTINCT cmdb_ci, outage_number, began FROM outage_facts)
    WHERE cmdb_ci != '' AND began IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cmdb_ci ORDER BY began) AS burst
    FROM spaced
)
SELECT cmdb_ci, min(began) AS first_begin, max(began) AS last_begin, count(*) AS event_count
FROM numbered
GROUP BY cmdb_ci, burst
HAVING event_count >= 2
