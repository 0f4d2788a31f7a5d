-- uses: well_formed_availability
SELECT flat.*
FROM well_formed_availability
WHERE is_daily AND sys_updated_on::DATE IN ('2025-01-07', '2025-01-08')
    AND local_start BETWEEN '2023-11-14 23:59:59' AND '2025-01-08 23:59:59'
