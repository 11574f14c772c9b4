SELECT table_name, coin_id, count(*) AS row_count, max(day) AS last_date
FROM (
    SELECT 'raw_price_history' AS table_name, coin_id, price_date AS day FROM raw_price_history
    UNION ALL
    SELECT 'coin_rank_snapshot', coin_id, valid_from::DATE FROM coin_rank_snapshot
)
WHERE coin_id IS NOT NULL AND NOT EXISTS (FROM raw_coins_markets WHERE id = coin_id)
GROUP BY ALL
