-- Each day's positive caps, largest first, with the day's total and the sum of the caps before.
SELECT price_date, coin_id, market_cap_usd AS cap, row_number() OVER ranking AS place,
       sum(cap) OVER ranking - cap AS ahead,
       sum(cap) OVER (PARTITION BY price_date) AS total, count(*) OVER (PARTITION BY price_date) AS n
FROM raw_price_history
WHERE market_cap_usd > 0
WINDOW ranking AS (PARTITION BY price_date ORDER BY market_cap_usd DESC, coin_id)
