WITH returns AS (FROM $_daily_returns WHERE days_ago < 90),
leaders AS (
    SELECT coin_id
    FROM raw_price_history
    WHERE price_usd > 0
    QUALIFY price_date = max(price_date) OVER () AND market_cap_usd IS NOT NULL
    ORDER BY market_cap_usd DESC, coin_id
    LIMIT 5
),
paired AS (
    SELECT coin.coin_id, leader.coin_id AS leader_id, coin.log_return AS y, leader.log_return AS x
    FROM returns AS coin JOIN returns AS leader USING (price_date)
    WHERE leader.coin_id IN (FROM leaders) AND coin.coin_id <> leader.coin_id
)
SELECT coin_id, leader_id, count(*) AS shared_days,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta
FROM paired
GROUP BY ALL
HAVING count(*) >= 30
