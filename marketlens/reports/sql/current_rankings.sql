SELECT (row_number() OVER (ORDER BY market_cap_rank, coin_id, valid_from))::INTEGER AS position,
       coin_id, market_cap_rank AS rank, coin_name AS name, coin_symbol AS symbol,
       printf('$%,.2f', price_usd::VARCHAR::DOUBLE) AS price_usd,
       printf('$%.1fB', market_cap_usd::VARCHAR::DOUBLE / 1e9) AS market_cap_usd,
       strftime(valid_from, '%Y-%m-%d') AS tracked_since
FROM coin_rank_snapshot
WHERE valid_to IS NULL
QUALIFY position <= 20
