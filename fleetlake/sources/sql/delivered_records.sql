-- uses: judged_pages
WITH listed AS (
    SELECT page_id, endpoint, board_id,
        unnest(json_extract(elements, '$[*]')) AS record,
        unnest(range(json_array_length(elements)::BIGINT)) AS place
    FROM judged_pages
    WHERE delivers
)
SELECT endpoint, board_id, record, row_number() OVER (ORDER BY page_id, place) AS record_no
FROM listed
WHERE json_type(record) = 'OBJECT'
