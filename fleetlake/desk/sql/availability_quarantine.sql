WITH fields AS (
    SELECT sys_id, sys_mod_count, copies, unnest([1, 2, 3, 4, 5]) AS field_no,
        unnest([
            'start_time', 'end_time', 'absolute_downtime', 'scheduled_downtime',
            'scheduled_availability'
        ]) AS field,
        unnest([start_time, end_time, absolute_downtime, scheduled_downtime,
            scheduled_availability])
            AS raw_value
    FROM (SELECT *, count(*) OVER (PARTITION BY sys_id, sys_mod_count) AS copies FROM availability)
)
SELECT DISTINCT ON (sys_id, sys_mod_count) sys_id, sys_mod_count, 'bad_' || field AS reason,
    raw_value, copies
FROM fields
WHERE if(
    field_no = 5,
    regexp_full_match(raw_value, '\d+(\.\d+)?'),
    strftime(try_cast(raw_value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = raw_value
) IS NOT TRUE
ORDER BY field_no
