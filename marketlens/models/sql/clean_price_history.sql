SELECT * FROM raw_price_history WHERE price_usd IS NOT NULL
