-- The price mart without its run time, which no statement can predict.
-- uses: quote_facts, quote_labels, quote_calendar, quote_places
WITH kept AS (
    SELECT min(quote_no) AS quote_no
    FROM quote_facts
    WHERE folder_date BETWEEN '2024-12-24' AND '2025-01-08' AND pickup_date_time >= '2025-01-07'
    GROUP BY offer
)
SELECT labels.* EXCLUDE (quote_no), calendar.* EXCLUDE (quote_no), places.* EXCLUDE (quote_no),
    protection AS ycpr_protection_flg_string,
    broker AS ycpr_broker,
    shop_detail AS ycpr_shop_detail,
    original_vehicle_category AS ycpr_vehicle_category_original,
    original_crs AS ycpr_crs_original,
    original_sample_vehicle AS ycpr_sample_vehicle_original,
    mapped_scrs AS ycpr_scrs_mapped,
    mapped_fmod AS ycpr_fmod_mapped,
    length_of_rent AS ycpr_rental_days_string,
    tariff_type AS ycpr_tariff_type,
    payment_type AS ycpr_payment_type,
    customer_no AS ycpr_customer_number,
    mapped_mileage AS ycpr_mileage_mapped,
    rate_level AS ycpr_rate_level,
    own_plan AS ycpr_own_plan_string,
    1 AS ycpr_record_sequence
FROM kept
JOIN quote_facts USING (quote_no)
JOIN quote_labels AS labels USING (quote_no)
JOIN quote_calendar AS calendar USING (quote_no)
JOIN quote_places AS places USING (quote_no)
WHERE pickup_date_time >= '2025-01-08' OR brnc_handover_country IN ('US', 'CA')
