SELECT coin.* EXCLUDE (high_24h_usd, low_24h_usd, all_time_high_usd, extracted_at),
       total_market_cap_usd, btc_dominance_pct, market_cap_change_pct_24h AS global_mcap_change_pct_24h,
       round(try_cast(100 * market_cap_usd / total_market_cap_usd AS DECIMAL(38, 12)), 4)::DOUBLE
           AS coin_market_dominance_pct,
       coin.extracted_at
FROM $price_analysis AS coin, $latest_global AS single_row
