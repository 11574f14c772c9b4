-- Each day gets its frames as lists. Means are cut to three places in integers first, so that they round exactly.
WITH framed AS (
    SELECT *,
           list(price_usd) OVER (days ROWS 6 PRECEDING) AS week,
           list(price_usd) OVER (days ROWS 29 PRECEDING) AS month,
           list(volume_usd) OVER (days ROWS 6 PRECEDING) AS volumes,
           list(price_usd) OVER (PARTITION BY coin_id) AS ever
    FROM $clean_price_history
    WINDOW days AS (PARTITION BY coin_id ORDER BY price_date)
)
SELECT coin_id, price_date, price_usd, market_cap_usd, volume_usd,
       round(try_cast(100 * (week[-1] - week[-2]) / week[-2] AS DECIMAL(38, 11)), 4)::DOUBLE AS daily_return_pct,
       round(trunc(list_sum(week) * 1000)::BIGINT // len(week) * 0.001, 2)::DOUBLE AS price_7d_avg,
       round(trunc(list_sum(month) * 1000)::BIGINT // len(month) * 0.001, 2)::DOUBLE AS price_30d_avg,
       round(list_stddev_samp(week)::DECIMAL(38, 10), 2)::DOUBLE AS volatility_7d,
       round(list_stddev_samp(month)::DECIMAL(38, 10), 2)::DOUBLE AS volatility_30d,
       round(trunc(list_sum(volumes) * 1000)::BIGINT // list_count(volumes) * 0.001, 2)::DOUBLE AS volume_7d_avg,
       1 + len([other FOR other IN ever IF other > price_usd]) AS price_rank_desc
FROM framed
