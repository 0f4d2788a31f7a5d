SELECT folder_date,
    strftime(folder_date, 'year=%Y/month=%m/day=%d') AS folder,
    count(competitor_prices.folder_date) AS quotes,
    count(*) FILTER (pickup_date_time >= '2025-01-07') AS upcoming,
    count(*) FILTER (shop_date_time::DATE < folder_date - 1) AS late
FROM (SELECT DATE '2025-01-08' - back::INTEGER AS folder_date FROM range(16) AS days(back))
LEFT JOIN competitor_prices USING (folder_date)
GROUP BY folder_date
