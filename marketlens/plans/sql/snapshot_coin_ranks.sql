WITH incoming AS (
    SELECT coin_id, coin_symbol, coin_name, price_usd, market_cap_usd, market_cap_rank, extracted_at
    FROM $latest_markets
    ANTI JOIN (FROM coin_rank_snapshot WHERE valid_from >= TIMESTAMP '2024-04-15') USING (coin_id)
    WHERE coin_id IS NOT NULL
),
reviewed AS (
    SELECT stored.* REPLACE (
        CASE WHEN valid_to IS NULL AND incoming.coin_id IS NOT NULL
                  AND (stored.market_cap_rank, stored.price_usd, stored.market_cap_usd)
                      IS DISTINCT FROM (incoming.market_cap_rank, incoming.price_usd, incoming.market_cap_usd)
             THEN TIMESTAMP '2024-04-15' ELSE valid_to END AS valid_to)
    FROM coin_rank_snapshot AS stored LEFT JOIN incoming ON incoming.coin_id = stored.coin_id
)
SELECT * FROM reviewed
UNION ALL
SELECT *, TIMESTAMP '2024-04-15', NULL FROM incoming ANTI JOIN (FROM reviewed WHERE valid_to IS NULL) USING (coin_id)
