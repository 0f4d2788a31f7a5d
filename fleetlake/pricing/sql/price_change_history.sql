-- uses: quote_facts
WITH observations AS (
    SELECT offer, shop_date_time, min(euro_price) AS price
    FROM quote_facts
    WHERE euro_price > 0 AND shop_date_time IS NOT NULL
    GROUP BY offer, shop_date_time
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY offer ORDER BY shop_date_time)
        - row_number() OVER (PARTITION BY offer, price ORDER BY shop_date_time) AS island
    FROM observations
),
runs AS (
    SELECT offer, price, min(shop_date_time) AS valid_from, count(*) AS observations
    FROM islands
    GROUP BY offer, price, island
)
SELECT offer.*, valid_from, lead(valid_from) OVER in_time AS valid_to, price,
    lag(price) OVER in_time AS previous_price, observations
FROM runs
WINDOW in_time AS (PARTITION BY offer ORDER BY valid_from)
