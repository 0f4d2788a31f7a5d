-- uses: quote_facts
SELECT quote_no,
    shop_date_time AS ycpr_shop_datm,
    year(shop_date_time) || '_' || week(shop_date_time) AS ycpr_shop_week,
    strftime(shop_date_time, '%Y%m%d')::INTEGER AS ycpr_shop_dtid,
    (DATE '2025-01-08' - shop_date_time::DATE)::INTEGER AS ycpr_date_diff,
    pickup_date_time AS ycpr_handover_datm,
    strftime(pickup_date_time, '%Y-%m-%d') AS ycpr_handover_date,
    date_trunc('week', pickup_date_time)::TIMESTAMP AS ycpr_handover_week_date,
    year(pickup_date_time) || '_' || week(pickup_date_time) AS ycpr_handover_week,
    strftime(pickup_date_time, '%Y_%m') AS ycpr_handover_month,
    dayname(pickup_date_time) AS ycpr_handover_day,
    strftime(pickup_date_time, '%Y%m%d')::INTEGER AS ycpr_handover_dtid,
    return_date_time AS ycpr_return_datm,
    strftime(return_date_time, '%Y%m%d')::INTEGER AS ycpr_return_dtid
FROM quote_facts
