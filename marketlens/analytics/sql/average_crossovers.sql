WITH sums AS (
    SELECT *, sum(price_usd) OVER (days ROWS 6 PRECEDING) AS short, sum(price_usd) OVER (days ROWS 29 PRECEDING) AS long
    FROM $clean_price_history
    WINDOW days AS (PARTITION BY coin_id ORDER BY price_date)
    QUALIFY row_number() OVER days >= 30
)
SELECT coin_id, price_date, if(30 * short > 7 * long, 'above', 'below') AS side, price_usd,
       short / 7 AS short_avg, long / 30 AS long_avg
FROM sums
WHERE 30 * short <> 7 * long
QUALIFY side <> lag(side) OVER (PARTITION BY coin_id ORDER BY price_date)
