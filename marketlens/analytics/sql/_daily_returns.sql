-- Each day with a positive price that follows another such calendar day.
SELECT today.coin_id, today.price_date, today.price_usd,
       eve.price_usd AS previous_price, eve.market_cap_usd AS previous_cap,
       (today.price_usd * 1000000000000)::HUGEINT / (eve.price_usd * 1000000000000)::HUGEINT AS growth,
       (growth - 1) * 100 AS return_pct, ln(growth) AS log_return,
       (SELECT max(price_date) FROM raw_price_history WHERE price_usd > 0) - today.price_date AS days_ago
FROM raw_price_history AS today
JOIN raw_price_history AS eve ON eve.coin_id = today.coin_id AND eve.price_date = today.price_date - 1
WHERE today.price_usd > 0 AND eve.price_usd > 0
