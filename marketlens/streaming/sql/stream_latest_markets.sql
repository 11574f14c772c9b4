SELECT coin_id, coin_symbol, coin_name, price_usd, market_cap_usd, market_cap_rank, extracted_at, rows_seen
FROM $latest_markets
JOIN (SELECT id, count(*) AS rows_seen FROM raw_coins_markets GROUP BY id) ON id IS NOT DISTINCT FROM coin_id
