-- Counts the open outages along each service's time line; an episode ends where none is left.
-- uses: latest_outages
WITH edges AS (
    SELECT cmdb_ci, unnest([began, ended]) AS moment, unnest([1, -1]) AS step
    FROM latest_outages
    WHERE cmdb_ci != '' AND ended >= began
),
levels AS (
    SELECT cmdb_ci, moment, count(*) FILTER (step = 1) AS beginning,
        sum(sum(step)) OVER (PARTITION BY cmdb_ci ORDER BY moment) AS still_open
    FROM edges
    GROUP BY cmdb_ci, moment
),
numbered AS (
    SELECT *, count(*) FILTER (still_open = 0) OVER (PARTITION BY cmdb_ci ORDER BY moment DESC)
        AS episode
    FROM levels
)
SELECT cmdb_ci, min(moment) AS episode_begin, max(moment) AS episode_end,
    sum(beginning)::BIGINT AS outage_count,
    date_sub('second', episode_begin, episode_end) AS down_seconds,
    date_sub(
        'second', lag(episode_end) OVER (PARTITION BY cmdb_ci ORDER BY episode_begin), episode_begin
    ) AS up_seconds_before
FROM numbered
GROUP BY cmdb_ci, episode
