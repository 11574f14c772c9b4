SELECT DISTINCT id AS coin_id, last_updated AS quoted_at, current_price AS price_usd
FROM raw_coins_markets
WHERE id IS NOT NULL AND last_updated IS NOT NULL AND current_price IS NOT NULL
