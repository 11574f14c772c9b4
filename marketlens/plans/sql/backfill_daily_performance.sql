WITH days AS (
    SELECT unnest(generate_series(min(extracted_at)::DATE, max(extracted_at)::DATE, INTERVAL 1 DAY))::DATE AS as_of_date
    FROM raw_coins_markets
),
coins AS (
    SELECT DISTINCT ON (as_of_date, id) *
    FROM days JOIN $_ordered_log ON extracted_at::DATE BETWEEN as_of_date - 89 AND as_of_date
    WHERE id IS NOT NULL
    ORDER BY age
),
totals AS (
    SELECT DISTINCT ON (as_of_date) as_of_date, total_market_cap_usd
    FROM days JOIN $_ordered_totals ON extracted_at::DATE BETWEEN as_of_date - 89 AND as_of_date
    ORDER BY age
)
SELECT as_of_date, id AS coin_id, current_price AS price_usd, market_cap AS market_cap_usd, market_cap_rank,
       extracted_at, total_market_cap_usd,
       round(try_cast(100 * market_cap / total_market_cap_usd AS DECIMAL(38, 12)), 4)::DOUBLE
           AS coin_market_dominance_pct
FROM coins JOIN totals USING (as_of_date)
