-- uses: service_ancestors, latest_outages
SELECT ancestor AS service_name,
    count(DISTINCT service) AS family_size,
    count(*) FILTER (cmdb_ci = ancestor) AS own_outages,
    count(outage_number) AS family_outages,
    count(*) FILTER (end_time = '') AS open_outages
FROM service_ancestors LEFT JOIN latest_outages ON cmdb_ci = service
GROUP BY ancestor
