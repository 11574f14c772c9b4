-- A decimal goes through its text to reach the nearest double.
SELECT coin_id, market_cap_rank AS rank, coin_name AS name, coin_symbol AS symbol,
       printf('$%,.2f', price_usd::VARCHAR::DOUBLE) AS price_usd,
       printf('%+.2f%%', price_change_pct_24h::VARCHAR::DOUBLE) AS change_24h,
       printf('$%.1fB', market_cap_usd::VARCHAR::DOUBLE / 1e9) AS market_cap_usd,
       printf('$%.1fB', volume_24h_usd::VARCHAR::DOUBLE / 1e9) AS volume_24h,
       printf('%.2f%%', volatility_pct_24h) AS volatility,
       printf('%.1f%%', pct_of_ath) AS pct_of_ath,
       printf('%.2f%%', coin_market_dominance_pct) AS dominance
FROM $build_coin_performance
ORDER BY rank, coin_id
