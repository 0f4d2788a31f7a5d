SELECT *, concat_ws(',', *COLUMNS(*)) AS plain_line
FROM (
    SELECT coalesce(COLUMNS(*), '')
    FROM (
        SELECT outage_number, cmdb_ci, outage_type, begin_time, end_time, short_description,
            u_affected_services
        FROM outages
    )
)
