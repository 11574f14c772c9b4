SELECT coin_id, price_date, price_usd,
       list_reduce(so_far, lambda average, price: 2 / 8 * price + (1 - 2 / 8) * average) AS ema_7,
       list_reduce(so_far, lambda average, price: 2 / 31 * price + (1 - 2 / 31) * average) AS ema_30
FROM (
    SELECT *, list(price_usd::DOUBLE) OVER (PARTITION BY coin_id ORDER BY price_date) AS so_far
    FROM $clean_price_history
)
