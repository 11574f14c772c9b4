SELECT coin_name, coin_id, if(coin_name IS NULL, NULL, min(coin_id) OVER (PARTITION BY coin_name)) AS selected_id
FROM (SELECT DISTINCT coin_id FROM $clean_price_history) LEFT JOIN $latest_markets USING (coin_id)
ORDER BY coin_name, coin_id
