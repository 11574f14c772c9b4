SELECT DISTINCT ON (day.coin_id, price_date)
       day.coin_id, price_date, day.price_usd, coin_name, market_cap_rank, valid_from
FROM $clean_price_history AS day
LEFT JOIN coin_rank_snapshot AS version
    ON version.coin_id = day.coin_id AND valid_from <= price_date AND coalesce(valid_to, 'infinity') > price_date
ORDER BY valid_from DESC
