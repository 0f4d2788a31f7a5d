-- uses: latest_outages, current_offerings
SELECT outage_number,
    name IS NOT NULL AS by_offering,
    coalesce(lower(outage_type) = 'planned', false) AS by_planned,
    coalesce(u_affected_services, '') != '' AS by_affected,
    sys_updated_on::DATE IN ('2025-01-07', '2025-01-08') AS in_delta
FROM latest_outages LEFT JOIN current_offerings ON name = cmdb_ci
WHERE by_offering OR by_planned OR by_affected
