-- uses: judged_pages
SELECT page_id, endpoint, fetch_id, page_kind,
    if(page_kind = 'data', json_array_length(elements), 0)::BIGINT AS listed,
    fetch_outcome,
    if(delivers, listed, 0) AS delivered
FROM judged_pages
