SELECT * EXCLUDE (poll_at, age)
FROM $_ordered_log AS log (
    coin_id, coin_symbol, coin_name, price_usd, market_cap_usd, market_cap_rank, volume_24h_usd, high_24h_usd,
    low_24h_usd, price_change_24h_usd, price_change_pct_24h, circulating_supply, total_supply, all_time_high_usd,
    all_time_high_date, last_updated_at, extracted_at
)
QUALIFY age = min(age) OVER (PARTITION BY coin_id)
