-- uses: quote_facts
WITH sellers AS (
    SELECT struct_pack(pickup_station, pickup_date_time, length_of_rent, mapped_crs, point_of_sales)
            AS market,
        competitor,
        min(euro_price) AS price
    FROM quote_facts
    WHERE quote_no IN (SELECT min(quote_no) FROM quote_facts WHERE euro_price > 0 GROUP BY offer)
    GROUP BY market, competitor
),
ranked AS (
    SELECT own.market,
        own.price AS own_price,
        count(rival.price) AS rivals,
        min(rival.price) AS rival_price,
        first(rival.competitor ORDER BY rival.price, rival.competitor) AS cheapest_rival,
        1 + count(*) FILTER (rival.price < own.price) AS own_rank
    FROM (FROM sellers WHERE competitor = 'Ownbrand') AS own
    LEFT JOIN (FROM sellers WHERE competitor != 'Ownbrand') AS rival
        ON rival.market IS NOT DISTINCT FROM own.market
    GROUP BY own.market, own.price
)
SELECT market.*, * EXCLUDE (market) FROM ranked
