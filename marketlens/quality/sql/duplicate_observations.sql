SELECT id AS coin_id, extracted_at, count(*) AS row_count, count(DISTINCT log) AS variants, variants > 1 AS conflicting
FROM raw_coins_markets AS log
WHERE id IS NOT NULL
GROUP BY id, extracted_at
HAVING count(*) > 1
