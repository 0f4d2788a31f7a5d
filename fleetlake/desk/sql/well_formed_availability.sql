WITH read AS (
    SELECT *, sys_mod_count = max(sys_mod_count) OVER (PARTITION BY sys_id) AS is_latest,
        [
            CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(written, '%Y-%m-%d %H:%M:%S') END
            FOR written IN [start_time, end_time, absolute_downtime, scheduled_downtime]
        ] AS clocks,
        [
            clock - to_hours(
                if(timezone('Europe/Berlin', timezone('UTC', clock - to_hours(2))) = clock, 2, 1)
            )
            FOR clock IN clocks[1:2]
        ] AS moments,
        string_split(display_name || '|', '|') AS pieces
    FROM availability
)
SELECT sys_id, sys_mod_count, sys_updated_on, is_latest,
    regexp_full_match(period_type, '[Dd][Aa][Ii][Ll][Yy]') AS is_daily,
    clocks[1] AS local_start, moments[1] AS period_start, moments[2] AS period_end,
    {
        start_utc: strftime(moments[1], '%d.%m.%Y %H:%M:%S'),
        end_utc: strftime(moments[2], '%d.%m.%Y %H:%M:%S'),
        period_type: upper(period_type[:1]) || lower(period_type[2:]),
        service_offering: regexp_replace(pieces[1], '[\t-\r\x85\pZ]+$', ''),
        service_commitment: regexp_replace(pieces[2], '^[\t-\r\x85\pZ]+', ''),
        allowed_downtime: epoch(clocks[3])::BIGINT,
        scheduled_downtime: epoch(clocks[4])::BIGINT,
        scheduled_availability: try_cast(scheduled_availability AS DOUBLE)
    } AS flat
FROM read
WHERE list_count(clocks) = 4 AND regexp_full_match(scheduled_availability, '\d+(\.\d+)?')
