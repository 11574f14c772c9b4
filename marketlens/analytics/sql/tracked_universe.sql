SELECT poll_at, (row_number() OVER (PARTITION BY poll_at ORDER BY market_cap DESC, id))::INTEGER AS position,
       id AS coin_id, market_cap AS market_cap_usd, market_cap_rank AS feed_rank
FROM (SELECT DISTINCT ON (poll_at, id) * FROM $_ordered_log WHERE id IS NOT NULL ORDER BY age)
WHERE market_cap IS NOT NULL
QUALIFY position <= 20
