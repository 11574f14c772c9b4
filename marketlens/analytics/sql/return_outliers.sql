WITH returns AS $_daily_returns
SELECT coin_id, price_date, log_return, mad, 0.6745 * (log_return - middle) / mad AS score
FROM returns
JOIN (
    SELECT coin_id, median(log_return) AS middle, mad(log_return) AS mad FROM returns GROUP BY ALL HAVING count(*) >= 30
) USING (coin_id)
WHERE mad >= 1e-9 AND abs(score) > 3.5
