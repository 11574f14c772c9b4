SELECT coin_id, coin_name, price_date, price_usd, daily_return_pct, price_7d_avg, volatility_7d
FROM $build_price_history
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY price_date DESC) <= 7
