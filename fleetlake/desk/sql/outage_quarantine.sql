-- uses: outage_facts
SELECT outage_number, sys_mod_count, reason, count(*) AS copies,
    u_custom_export_fields AS raw_export
FROM outage_facts
WHERE reason IS NOT NULL
GROUP BY ALL
