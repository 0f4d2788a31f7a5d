WITH parsed AS (
    SELECT page_id, endpoint, fetch_id, board_id,
        CASE endpoint WHEN 'sprints' THEN 'values' WHEN 'offerings' THEN 'result'
            ELSE 'TableList' END AS list_key,
        if(endpoint = 'sprints', 'errorMessages', 'error') AS error_key,
        if(json_valid(body), body, 'null')::JSON AS document
    FROM api_pages
    WHERE endpoint IN ('sprints', 'offerings', 'catalog')
),
classified AS (
    SELECT *, json_extract(document, list_key) AS elements,
        CASE
            WHEN json_type(document) != 'OBJECT' THEN 'broken'
            WHEN list_contains(json_keys(document), error_key) THEN 'error'
            WHEN NOT list_contains(json_keys(document), list_key) THEN 'empty'
            WHEN json_type(elements) IS DISTINCT FROM 'ARRAY' THEN 'broken'
            WHEN json_array_length(elements) = 0 THEN 'empty'
            ELSE 'data'
        END AS page_kind
    FROM parsed
),
ended AS (
    SELECT *,
        arg_min(page_kind, page_id) FILTER (page_kind != 'data')
            OVER (PARTITION BY endpoint, fetch_id) AS last_kind,
        bool_and(page_kind = 'data')
            OVER (PARTITION BY endpoint, fetch_id ORDER BY page_id) AS before_end
    FROM classified
)
SELECT page_id, endpoint, fetch_id, board_id, elements, page_kind,
    CASE
        WHEN last_kind = 'error' AND endpoint = 'sprints' THEN 'stopped'
        WHEN last_kind IN ('error', 'broken') THEN 'failed'
        ELSE 'complete'
    END AS fetch_outcome,
    before_end AND fetch_outcome != 'failed' AS delivers
FROM ended
