-- uses: object_facts
WITH days AS (
    SELECT DISTINCT top_folder AS dataset,
        try(make_date(day_folder.y::BIGINT, day_folder.m::BIGINT, day_folder.d::BIGINT)) AS day
    FROM object_facts
    WHERE bucket_name = 'lake' AND size_bytes > 0
)
SELECT dataset, day + 1 AS gap_start,
    lead(day) OVER (PARTITION BY dataset ORDER BY day) - 1 AS gap_end,
    (gap_end - day)::INTEGER AS missing_days
FROM days
WHERE year(day) BETWEEN 1 AND 9999
QUALIFY missing_days > 0
