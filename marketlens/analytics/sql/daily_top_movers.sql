SELECT price_date, if(return_pct > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY price_date, side ORDER BY abs(return_pct) DESC, coin_id))::INTEGER AS position,
       coin_id, price_usd, return_pct
FROM $_daily_returns
WHERE return_pct <> 0
QUALIFY position <= 5
