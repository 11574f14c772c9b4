WITH mart AS $build_price_history,
added AS (
    SELECT *, max(price_usd) OVER (PARTITION BY coin_id) AS peak
    FROM $repair_price_history
    WHERE price_date > ALL (SELECT price_date FROM mart)
)
SELECT * FROM mart
UNION ALL
SELECT * EXCLUDE (peak)
         REPLACE (round(try_cast(100 * (price_usd - peak) / peak AS DECIMAL(38, 10)), 2)::DOUBLE AS pct_from_90d_high)
FROM added
