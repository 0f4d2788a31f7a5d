-- uses: outage_facts
SELECT DISTINCT ON (outage_number) * FROM outage_facts ORDER BY sys_mod_count DESC
