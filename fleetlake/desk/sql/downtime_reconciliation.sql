-- uses: daily_availability, outage_episodes
SELECT sys_id, service_offering, period_start, period_end, allowed_downtime AS reported_seconds,
    coalesce(sum(greatest(0, date_sub(
        'second', greatest(episode_begin, period_start), least(episode_end, period_end)
    ))) FILTER (cmdb_ci IS NOT NULL), 0)::BIGINT AS outage_seconds
FROM daily_availability LEFT JOIN outage_episodes ON cmdb_ci = service_offering
GROUP BY sys_id, service_offering, period_start, period_end, allowed_downtime
HAVING outage_seconds != reported_seconds
