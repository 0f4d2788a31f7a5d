-- The sprints that each issue copy mentions, and whether a sprint is the one mentioned last.
-- uses: log_items
WITH lists AS (
    SELECT fetch_seq, log_no,
        list_concat(string_split(from_value, ','), string_split(to_value, ',')) AS pieces
    FROM log_items
    WHERE field = 'Sprint'
),
mentions AS (
    SELECT fetch_seq, log_no, generate_subscripts(pieces, 1) AS piece_no,
        try_cast(regexp_extract(unnest(pieces), '^ *([+-]?\d+) *$', 1) AS BIGINT) AS sprint_id
    FROM lists
)
SELECT DISTINCT fetch_seq, sprint_id,
    sprint_id = arg_max(sprint_id, (log_no, piece_no)) OVER (PARTITION BY fetch_seq) AS is_active
FROM mentions
WHERE sprint_id IS NOT NULL
