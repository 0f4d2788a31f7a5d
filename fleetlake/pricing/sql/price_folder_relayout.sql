SELECT strftime(coalesce(shop_date_time::DATE, folder_date), 'year=%Y/month=%m/day=%d') AS folder,
    count(*) AS quotes,
    count(*) FILTER (shop_date_time::DATE != folder_date) AS moved,
    count(DISTINCT folder_date) AS source_folders
FROM competitor_prices
GROUP BY folder
