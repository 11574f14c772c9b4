SELECT coin_id, price_date, records,
       CASE WHEN stored.extracted_at IS NULL THEN 'insert'
            WHEN (stored.price_usd, stored.market_cap_usd, stored.volume_usd)
                 IS DISTINCT FROM (winner.price_usd, winner.market_cap_usd, winner.volume_usd) THEN 'update'
            ELSE 'unchanged' END AS action,
       stored.price_usd AS old_price, winner.price_usd AS new_price,
       (new_price - old_price) / nullif(old_price, 0) * 100 AS price_change_pct
FROM (SELECT coin_id, price_date, count(*) AS records FROM price_records GROUP BY ALL)
JOIN $upsert_price_records AS winner USING (coin_id, price_date)
LEFT JOIN raw_price_history AS stored USING (coin_id, price_date)
