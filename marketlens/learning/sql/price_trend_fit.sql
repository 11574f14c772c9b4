SELECT coin_id, max(price_date) AS last_date, count(*) AS days,
       if(min(y) = max(y), 0, regr_slope(y, x)) AS daily_log_growth,
       if(min(y) = max(y), NULL, corr(y, x) ** 2) AS r_squared,
       exp(avg(y) + (7 - avg(x)) * daily_log_growth) AS price_in_7_days
FROM (
    SELECT *, ln(price_usd) AS y, price_date - max(price_date) OVER (PARTITION BY coin_id) AS x
    FROM raw_price_history
    WHERE price_usd > 0
)
WHERE x > -90
GROUP BY coin_id
HAVING count(*) >= 7
