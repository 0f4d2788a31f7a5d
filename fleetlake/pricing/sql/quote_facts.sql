-- Every quote with the values that the price statements share; offer is its 20-column key.
SELECT *,
    CASE WHEN substr(shop_detail, 6, 3) = 'GDS' THEN 'GDS' ELSE 'No GDS' END AS channel,
    coalesce(nullif(converted_price, 0), original_price) AS final_price,
    CASE WHEN converted_currency = 'EUR' AND converted_price > 0 AND converted_price < 1000000
        THEN converted_price END AS euro_price,
    try_cast(regexp_extract(pickup_station, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS station_code,
    try_cast(regexp_extract(return_station, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS return_code,
    try_cast(regexp_extract(length_of_rent, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS rental_days,
    struct_pack(
        pickup_station, return_station, pickup_date_time, return_date_time, length_of_rent,
        competitor, broker, protection, channel := channel, original_vehicle_category, original_crs,
        mapped_scrs, mapped_fmod, mapped_crs, tariff_type, payment_type, customer_no,
        point_of_sales, original_mileage, mapped_mileage
    ) AS offer,
    row_number() OVER (
        ORDER BY created_at DESC NULLS LAST, shop_date_time DESC NULLS LAST,
            final_price NULLS FIRST, shop_detail NULLS FIRST, original_sample_vehicle NULLS FIRST,
            rate_level NULLS FIRST, own_plan NULLS FIRST, converted_currency NULLS FIRST,
            original_currency NULLS FIRST, offer, folder_date, converted_price, original_price
    ) AS quote_no
FROM competitor_prices
