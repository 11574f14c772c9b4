-- The market log with "age": 1 for the latest row of all, by load time, quote time and then the other columns.
SELECT *,
       time_bucket(INTERVAL 30 MINUTE, extracted_at) AS poll_at,
       row_number() OVER (ORDER BY (
           extracted_at, last_updated, symbol, name, current_price, market_cap, market_cap_rank, total_volume,
           high_24h, low_24h, price_change_24h, price_change_pct_24h, circulating_supply, total_supply, ath, ath_date
       ) DESC) AS age
FROM raw_coins_markets
