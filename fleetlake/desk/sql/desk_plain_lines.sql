-- uses: outages_ingest, well_formed_availability, offerings_ingest
SELECT 'outages' AS table_name, concat_ws(',', *COLUMNS(*)) AS plain_line, false AS is_header
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM outages_ingest)
UNION ALL
SELECT 'availability', concat_ws(',', *COLUMNS(*)), false
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (SELECT flat.* FROM well_formed_availability))
UNION ALL
SELECT 'offerings', concat_ws(',', *COLUMNS(*)), false
FROM (SELECT coalesce(COLUMNS(*), '') FROM offerings_ingest)
UNION ALL
SELECT 'outages', 'number,cmdb_ci,type,begin,end,task_number,task_number.cmdb_ci,'
    || 'task_number.short_description,task_number.ref_incident.u_workstation,duration,'
    || 'u_affected_services', true
UNION ALL
SELECT 'availability', 'start,end,type,service_offering,service_commitment,allowed_downtime,'
    || 'scheduled_downtime,scheduled_availability', true
UNION ALL
SELECT 'offerings', 'name,parent.service_classification,parent,portfolio_status,service_status,'
    || 'owned_by,delivery_manager,support_group,cost_center', true
