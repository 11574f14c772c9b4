SELECT logged.*, price_usd AS history_price,
       CASE WHEN price_usd IS NULL THEN 'missing'
            WHEN price_usd < 0.95 * logged_low OR price_usd > 1.05 * logged_high THEN 'mismatch'
            ELSE 'ok' END AS status
FROM (
    SELECT id AS coin_id, extracted_at::DATE AS price_date,
           min(current_price) AS logged_low, max(current_price) AS logged_high
    FROM raw_coins_markets
    WHERE id IS NOT NULL AND current_price > 0
    GROUP BY ALL
) AS logged
LEFT JOIN raw_price_history USING (coin_id, price_date)
