WITH priced AS $clean_price_history,
days AS (
    SELECT coin_id, unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM priced
    GROUP BY coin_id
)
SELECT days.coin_id, day AS price_date, price_usd, if(priced.price_date = day, volume_usd, NULL) AS volume_usd,
       priced.price_date AS source_date, priced.price_date < day AS is_filled
FROM days ASOF JOIN priced ON priced.coin_id = days.coin_id AND priced.price_date <= day
