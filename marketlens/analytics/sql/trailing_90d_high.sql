WITH priced AS $clean_price_history
SELECT today.coin_id, today.price_date, today.price_usd,
       max(past.price_usd) AS high_90d, min(past.price_usd) AS low_90d,
       last(past.price_date ORDER BY past.price_usd, past.price_date) AS high_date,
       today.price_usd = high_90d AS is_90d_high,
       round(try_cast(100 * (today.price_usd - high_90d) / high_90d AS DECIMAL(38, 10)), 2)::DOUBLE AS pct_from_90d_high
FROM priced AS today
JOIN priced AS past ON past.coin_id = today.coin_id AND today.price_date - past.price_date BETWEEN 0 AND 89
GROUP BY today.coin_id, today.price_date, today.price_usd
