-- Spreads the probability of a walk forward from every status, one move at a time.
-- uses: issue_facts, status_moves
WITH RECURSIVE moves AS (
    SELECT issue_fields.project.key AS project_key, from_status, to_status,
        count(*) / sum(count(*)) OVER (PARTITION BY project_key, from_status) AS chance
    FROM status_moves JOIN issue_facts USING (fetch_seq)
    WHERE last_anywhere AND project_key IS NOT NULL
        AND from_status IS NOT NULL AND to_status IS NOT NULL
    GROUP BY project_key, from_status, to_status
),
walks AS (
    SELECT project_key, status_name, status_name AS reached, 1::DOUBLE AS mass, 0 AS steps
    FROM (SELECT DISTINCT project_key, unnest([from_status, to_status]) AS status_name FROM moves)
    UNION ALL
    SELECT walks.project_key, status_name, to_status, sum(mass * chance), steps + 1
    FROM walks JOIN moves ON moves.project_key = walks.project_key AND from_status = reached
    WHERE steps < 20 AND reached NOT IN ('Shipped', 'Dropped')
    GROUP BY ALL
)
SELECT project_key, status_name,
    coalesce(sum(mass) FILTER (reached = 'Shipped'), 0) AS ship_chance,
    coalesce(sum(mass) FILTER (reached = 'Dropped'), 0) AS drop_chance
FROM walks
GROUP BY project_key, status_name
