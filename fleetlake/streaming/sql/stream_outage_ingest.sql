-- uses: loadable_outages
SELECT DISTINCT * EXCLUDE (sys_updated_on) FROM loadable_outages
