SELECT * EXCLUDE (poll_at, age), count(*) OVER (PARTITION BY id, last_updated) AS copies
FROM $_ordered_log
WHERE id IS NOT NULL AND last_updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY extracted_at, age) = 1
UNION ALL
SELECT *, count(*) FROM raw_coins_markets WHERE id IS NULL OR last_updated IS NULL GROUP BY ALL
