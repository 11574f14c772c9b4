SELECT id AS coin_id, date_trunc('hour', extracted_at) AS hour_start,
       first(current_price ORDER BY extracted_at, current_price) AS open_price,
       max(current_price) AS high_price, min(current_price) AS low_price,
       last(current_price ORDER BY extracted_at, current_price) AS close_price,
       count(*) AS row_count
FROM raw_coins_markets
WHERE id IS NOT NULL AND current_price > 0
GROUP BY ALL
