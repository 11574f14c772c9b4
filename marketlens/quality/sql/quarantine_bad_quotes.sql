SELECT id, symbol, current_price, market_cap_rank, last_updated, extracted_at,
       concat_ws(',',
           CASE WHEN id IS NULL THEN 'null_id' END,
           CASE WHEN symbol IS NULL THEN 'null_symbol' END,
           CASE WHEN current_price IS NULL THEN 'null_price' END,
           CASE WHEN market_cap_rank IS NULL THEN 'null_rank' END,
           CASE WHEN current_price <= 0 THEN 'price_not_positive' END,
           CASE WHEN current_price NOT BETWEEN low_24h AND high_24h THEN 'price_outside_range' END) AS reasons
FROM raw_coins_markets
WHERE reasons <> ''
