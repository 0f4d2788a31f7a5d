-- uses: quote_facts
WITH winners AS (
    SELECT offer,
        min(quote_no) FILTER (
            folder_date BETWEEN '2024-12-23' AND '2025-01-07' AND pickup_date_time >= '2025-01-06'
        ) AS old_no,
        min(quote_no) FILTER (
            folder_date BETWEEN '2024-12-24' AND '2025-01-08' AND pickup_date_time >= '2025-01-07'
        ) AS new_no
    FROM quote_facts
    GROUP BY offer
)
SELECT unnest(winners.offer),
    CASE WHEN old_no IS NULL THEN 'insert' WHEN new_no IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind,
    earlier.final_price AS old_price,
    later.final_price AS new_price
FROM winners
LEFT JOIN quote_facts AS earlier ON earlier.quote_no = old_no
LEFT JOIN quote_facts AS later ON later.quote_no = new_no
WHERE (old_no IS NULL) != (new_no IS NULL)
    OR earlier.created_at IS DISTINCT FROM later.created_at
    OR earlier.shop_date_time IS DISTINCT FROM later.shop_date_time
    OR earlier.final_price IS DISTINCT FROM later.final_price
