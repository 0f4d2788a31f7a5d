-- Every outage row with its UTC times and the reason, if any, for not loading it.
WITH read AS (
    SELECT *,
        if(json_valid(u_custom_export_fields), u_custom_export_fields, 'null')::JSON AS export,
        [
            CASE WHEN regexp_full_match(written, '\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d')
                THEN try_strptime(written, '%d.%m.%Y %H:%M:%S') END
            FOR written IN [begin_time, end_time]
        ] AS clocks,
        [
            clock - to_hours(
                if(timezone('Europe/Berlin', timezone('UTC', clock - to_hours(2))) = clock, 2, 1)
            )
            FOR clock IN clocks
        ] AS moments
    FROM outages
)
SELECT * EXCLUDE (clocks, moments), moments[1] AS began, moments[2] AS ended,
    try_cast(regexp_extract(export ->> 'duration_seconds', '^ *([+-]?\d+) *$', 1) AS BIGINT)
        AS exported_seconds,
    CASE
        WHEN json_type(export) != 'OBJECT' THEN 'not_object'
        WHEN len(json_keys(export)) = 0 THEN 'empty_object'
        WHEN NOT list_has_all(json_keys(export), [
            'task_number.cmdb_ci', 'task_number.short_description',
            'task_number.ref_incident.u_workstation'
        ]) THEN 'missing_key'
        WHEN exported_seconds IS NULL THEN 'bad_duration'
        WHEN began IS NULL AND begin_time IS DISTINCT FROM '' THEN 'bad_begin'
        WHEN ended IS NULL AND end_time IS DISTINCT FROM '' THEN 'bad_end'
    END AS reason
FROM read
