SELECT coin_id, date_trunc('month', price_date)::DATE AS month_start, count(*) AS days,
       first(price_usd ORDER BY price_date) AS open_price, max(price_usd) AS high_price, min(price_usd) AS low_price,
       last(price_usd ORDER BY price_date) AS close_price, sum(volume_usd)::DOUBLE AS volume_usd,
       round((100 * (close_price - open_price) / open_price)::DECIMAL(38, 11), 4)::DOUBLE AS return_pct,
       rank() OVER (PARTITION BY month_start ORDER BY return_pct DESC) AS return_rank
FROM raw_price_history
WHERE price_usd > 0
GROUP BY coin_id, month_start
