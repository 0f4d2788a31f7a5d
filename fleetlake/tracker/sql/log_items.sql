-- uses: issue_facts
WITH histories AS (
    SELECT fetch_seq, unnest(changelog.histories) AS history, unnest(history_times) AS happened,
        generate_subscripts(changelog.histories, 1) AS history_no
    FROM issue_facts
),
items AS (
    SELECT fetch_seq, happened, history_no, unnest(history.items) AS item,
        generate_subscripts(history.items, 1) AS item_no
    FROM histories
)
SELECT fetch_seq, happened, item.*,
    row_number() OVER (PARTITION BY fetch_seq ORDER BY history_no, item_no) AS log_no
FROM items
