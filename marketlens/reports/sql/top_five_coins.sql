SELECT (row_number() OVER (ORDER BY market_cap_rank, coin_id))::INTEGER AS position, coin_id, coin_name, price_usd,
       market_cap_rank, price_change_pct_24h, volatility_pct_24h, coin_market_dominance_pct
FROM $build_coin_performance
QUALIFY position <= 5
