SELECT * EXCLUDE (poll_at, age) RENAME (btc_dominance AS btc_dominance_pct, eth_dominance AS eth_dominance_pct)
FROM $_ordered_totals
WHERE age = 1
