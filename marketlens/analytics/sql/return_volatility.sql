SELECT coin_id, price_date, return_pct, count(*) OVER week AS returns_7d, count(*) OVER month AS returns_30d,
       stddev_samp(return_pct) OVER week AS return_volatility_7d,
       stddev_samp(return_pct) OVER month AS return_volatility_30d
FROM $_daily_returns
WINDOW week AS (PARTITION BY coin_id ORDER BY price_date RANGE INTERVAL 6 DAY PRECEDING),
       month AS (PARTITION BY coin_id ORDER BY price_date RANGE INTERVAL 29 DAY PRECEDING)
