-- DuckDB divides in doubles. Passing through a decimal makes a quotient that is exactly halfway round away from zero.
SELECT coin_id, coin_symbol, coin_name, price_usd, market_cap_usd, market_cap_rank, volume_24h_usd, high_24h_usd,
       low_24h_usd, price_change_pct_24h, all_time_high_usd,
       round(spread, 2)::DOUBLE AS price_range_24h,
       round(try_cast(100 * spread / low_24h_usd AS DECIMAL(38, 10)), 2)::DOUBLE AS volatility_pct_24h,
       round(try_cast(100 * price_usd / all_time_high_usd AS DECIMAL(38, 10)), 2)::DOUBLE AS pct_of_ath,
       round(try_cast(volume_24h_usd / market_cap_usd AS DECIMAL(38, 12)), 4)::DOUBLE AS volume_to_mcap_ratio,
       extracted_at
FROM (SELECT *, high_24h_usd - low_24h_usd AS spread FROM $latest_markets)
