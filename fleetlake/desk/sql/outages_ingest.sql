-- uses: loadable_outages
SELECT * EXCLUDE (sys_mod_count, sys_updated_on) FROM loadable_outages
