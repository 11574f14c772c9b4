SELECT (row_number() OVER (ORDER BY id))::INTEGER AS position, id AS coin_id
FROM raw_coins_markets
GROUP BY id
QUALIFY position <= 5
