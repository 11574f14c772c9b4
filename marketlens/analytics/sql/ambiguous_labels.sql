SELECT kind, lower(trim(text, ' ')) AS label, count(*) AS coin_count,
       first(coin_id ORDER BY market_cap_usd DESC NULLS LAST, coin_id) AS leading_coin_id
FROM (SELECT *, unnest(['symbol', 'name']) AS kind, unnest([coin_symbol, coin_name]) AS text FROM $latest_markets)
WHERE coin_id IS NOT NULL AND label <> ''
GROUP BY ALL
HAVING count(*) > 1
