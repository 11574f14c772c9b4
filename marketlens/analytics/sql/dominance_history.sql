WITH totals AS (SELECT DISTINCT ON (extracted_at) * FROM $_ordered_totals ORDER BY age),
matched AS (
    SELECT id AS coin_id, seen.extracted_at, market_cap AS market_cap_usd,
           if(totals.extracted_at >= seen.extracted_at - INTERVAL 60 MINUTE, totals.extracted_at, NULL) AS global_at,
           if(global_at IS NULL, NULL, totals.total_market_cap_usd) AS total_market_cap_usd
    FROM $_observations AS seen ASOF LEFT JOIN totals ON totals.extracted_at <= seen.extracted_at
)
SELECT *, round(try_cast(100 * market_cap_usd / total_market_cap_usd AS DECIMAL(38, 12)), 4)::DOUBLE AS dominance_pct
FROM matched
