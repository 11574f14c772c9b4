SELECT total_market_cap_usd, btc_dominance_pct, eth_dominance_pct, market_cap_change_pct_24h, extracted_at,
       printf('$%.2fT', total_market_cap_usd::VARCHAR::DOUBLE / 1e12) AS total_text,
       printf('%.1f%%', btc_dominance_pct::VARCHAR::DOUBLE) AS btc_text,
       printf('%.1f%%', eth_dominance_pct::VARCHAR::DOUBLE) AS eth_text,
       printf('%.2f%%', market_cap_change_pct_24h::VARCHAR::DOUBLE) AS change_text
FROM $latest_global
