-- uses: well_formed_availability
SELECT DISTINCT sys_id, local_start, period_start, period_end, flat.*
FROM well_formed_availability
WHERE is_latest AND is_daily
