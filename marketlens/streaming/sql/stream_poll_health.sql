SELECT time_bucket(INTERVAL 30 MINUTE, extracted_at) AS poll_at, count(*) AS row_count,
       count(*) - count(id) AS null_ids, count(*) - count(symbol) AS null_symbols,
       count(*) - count(current_price) AS null_prices, count(*) - count(market_cap_rank) AS null_ranks,
       greatest(null_ids, null_symbols, null_prices, null_ranks) = 0 AS passed
FROM raw_coins_markets
GROUP BY poll_at
