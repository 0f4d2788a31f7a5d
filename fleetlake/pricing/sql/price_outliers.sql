-- uses: quote_facts
SELECT pickup_station, mapped_scrs, length_of_rent, competitor, shop_date_time,
    euro_price AS price,
    median(euro_price) OVER peers AS peer_median,
    count(*) OVER peers AS peer_count
FROM quote_facts
WHERE euro_price > 0
WINDOW peers AS (PARTITION BY pickup_station, mapped_scrs, length_of_rent)
QUALIFY peer_count >= 5 AND (price > 5 * peer_median OR peer_median > 5 * price)
