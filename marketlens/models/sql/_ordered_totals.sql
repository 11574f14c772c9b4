-- The global log with "age": 1 for the latest row, by load time and then the other columns.
SELECT *,
       time_bucket(INTERVAL 30 MINUTE, extracted_at) AS poll_at,
       row_number() OVER (ORDER BY (
           extracted_at, active_cryptocurrencies, total_market_cap_usd, total_volume_usd, btc_dominance,
           eth_dominance, market_cap_change_pct_24h
       ) DESC) AS age
FROM raw_global_stats
