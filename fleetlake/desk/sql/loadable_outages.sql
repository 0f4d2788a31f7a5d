-- uses: outage_facts
SELECT outage_number, cmdb_ci, outage_type,
    coalesce(strftime(began, '%d.%m.%Y %H:%M:%S'), '') AS begin_utc,
    coalesce(strftime(ended, '%d.%m.%Y %H:%M:%S'), '') AS end_utc,
    task_number,
    export ->> '/task_number.cmdb_ci' AS task_cmdb_ci,
    export ->> '/task_number.short_description' AS task_short_description,
    export ->> '/task_number.ref_incident.u_workstation' AS task_workstation,
    exported_seconds AS duration,
    u_affected_services, sys_mod_count, sys_updated_on
FROM outage_facts
WHERE reason IS NULL
