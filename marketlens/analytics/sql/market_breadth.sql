SELECT price_date, count(*) FILTER (return_pct > 0) AS advancers, count(*) FILTER (return_pct < 0) AS decliners,
       count(*) FILTER (return_pct = 0) AS unchanged, median(return_pct) AS median_return_pct,
       (sum(advancers - decliners) OVER (ORDER BY price_date))::BIGINT AS advance_decline_line
FROM $_daily_returns
GROUP BY price_date
