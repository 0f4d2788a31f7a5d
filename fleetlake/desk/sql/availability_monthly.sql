-- uses: daily_availability, current_offerings
SELECT parent, date_trunc('month', local_start)::DATE AS report_month,
    count(*) AS records,
    count(DISTINCT service_offering) AS offerings,
    count(*) FILTER (allowed_downtime > 0) AS records_down,
    sum(allowed_downtime)::BIGINT AS down_seconds,
    avg(scheduled_availability) AS mean_availability,
    min(scheduled_availability) AS worst_availability
FROM daily_availability LEFT JOIN current_offerings ON name = service_offering
GROUP BY parent, report_month
