SELECT id AS coin_id, last_updated::DATE AS candle_date,
       first(current_price ORDER BY last_updated, current_price) AS open_price,
       max(current_price) AS high_price, min(current_price) AS low_price,
       last(current_price ORDER BY last_updated, current_price) AS close_price,
       count(DISTINCT (last_updated, current_price)) AS quotes,
       last(total_volume ORDER BY last_updated, current_price, total_volume NULLS FIRST) AS volume_24h_usd
FROM raw_coins_markets
WHERE id IS NOT NULL AND last_updated IS NOT NULL AND current_price > 0
GROUP BY ALL
