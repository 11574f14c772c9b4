SELECT coin_id, price_date, price_usd, price_7d_avg, price_30d_avg, volume_usd, daily_return_pct, volatility_7d
FROM $rolling_metrics
WHERE coin_id = (SELECT first(coin_id ORDER BY coin_name, coin_id) FROM $coins_with_history)
ORDER BY price_date
