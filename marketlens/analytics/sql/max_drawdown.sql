WITH days AS (
    SELECT *, max(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS high,
           ((price_usd * 1000000000000)::HUGEINT / (high * 1000000000000)::HUGEINT - 1) * 100 AS drawdown
    FROM raw_price_history
    WHERE price_usd > 0
),
worst AS (
    SELECT DISTINCT ON (coin_id) coin_id, drawdown AS depth, high AS peak, if(drawdown < 0, price_date, NULL) AS trough
    FROM days
    ORDER BY drawdown, price_date
)
SELECT coin_id, depth AS max_drawdown_pct,
       max(price_date) FILTER (price_date < trough AND price_usd = peak) AS peak_date,
       trough AS trough_date,
       min(price_date) FILTER (price_date > trough AND price_usd >= peak) AS recovery_date
FROM worst JOIN days USING (coin_id)
GROUP BY coin_id, depth, trough
