SELECT id AS coin_id, count(DISTINCT extracted_at) AS loads,
       count(*) FILTER (step > 3600 * 1000000::BIGINT) AS gaps,
       max(nullif(step, 0)) // 1000000 AS longest_step_seconds,
       max(extracted_at) AS last_loaded, max(last_updated) AS last_quoted,
       CASE WHEN max(extracted_at) < (SELECT max(extracted_at) FROM raw_coins_markets) - INTERVAL 24 HOUR THEN 'dropped'
            WHEN last_quoted IS NULL OR last_quoted < last_loaded - INTERVAL 60 MINUTE THEN 'stale'
            ELSE 'fresh' END AS status
FROM (
    SELECT *, epoch_us(extracted_at) - epoch_us(lag(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at)) AS step
    FROM raw_coins_markets
    WHERE id IS NOT NULL
)
GROUP BY id
