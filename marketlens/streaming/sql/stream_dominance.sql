SELECT id AS coin_id, poll_at, market_cap AS market_cap_usd, total_market_cap_usd,
       round(try_cast(100 * market_cap / total_market_cap_usd AS DECIMAL(38, 12)), 4)::DOUBLE AS dominance_pct
FROM (SELECT DISTINCT ON (id, poll_at) * FROM $_ordered_log WHERE id IS NOT NULL ORDER BY age)
JOIN (SELECT DISTINCT ON (poll_at) * FROM $_ordered_totals ORDER BY age) USING (poll_at)
