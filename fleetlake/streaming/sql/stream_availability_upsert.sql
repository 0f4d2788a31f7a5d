-- uses: well_formed_availability
SELECT DISTINCT ON (sys_id) sys_id, sys_mod_count, flat.*
FROM well_formed_availability
ORDER BY sys_mod_count DESC
