-- uses: latest_outages, current_offerings
WITH affected AS (
    SELECT DISTINCT outage_number, cmdb_ci, began, ended,
        regexp_replace(
            unnest(string_split(u_affected_services, '|')),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ) AS service_name
    FROM latest_outages
)
SELECT service_name,
    count(*) AS outage_count,
    count(DISTINCT cmdb_ci) FILTER (cmdb_ci != '') AS causes,
    coalesce(sum(date_sub('second', began, ended)) FILTER (ended >= began), 0)::BIGINT
        AS down_seconds,
    parent_service_classification AS criticality, owned_by
FROM affected LEFT JOIN current_offerings ON name = service_name
WHERE service_name != ''
GROUP BY ALL
