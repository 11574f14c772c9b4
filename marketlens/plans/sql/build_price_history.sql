SELECT coin_id, coin_symbol, coin_name, day.* EXCLUDE (coin_id),
       day.price_usd = peak AS is_90d_high,
       round(try_cast(100 * (day.price_usd - peak) / peak AS DECIMAL(38, 10)), 2)::DOUBLE AS pct_from_90d_high,
       round(try_cast(100 * day.price_usd / all_time_high_usd AS DECIMAL(38, 10)), 2)::DOUBLE AS pct_of_ath
FROM $rolling_metrics AS day
JOIN (SELECT coin_id, max(price_usd) AS peak FROM raw_price_history GROUP BY coin_id) USING (coin_id)
LEFT JOIN $latest_markets USING (coin_id)
