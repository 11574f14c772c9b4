SELECT price_date, count(*) AS members, weighted_avg(return_pct, previous_cap) AS index_return_pct,
       100 * product(1 + index_return_pct / 100) OVER (ORDER BY price_date) AS index_level
FROM (
    SELECT * FROM $_daily_returns
    WHERE previous_cap > 0
    QUALIFY row_number() OVER (PARTITION BY price_date ORDER BY previous_cap DESC, coin_id) <= 20
)
GROUP BY price_date
