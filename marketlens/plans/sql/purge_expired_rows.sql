SELECT table_name, extracted_at::DATE AS extracted_date,
       count(*) FILTER (extracted_at >= TIMESTAMP '2024-01-16') AS kept_rows,
       count(*) FILTER (extracted_at < TIMESTAMP '2024-01-16') AS deleted_rows
FROM (
    SELECT 'raw_coins_markets' AS table_name, extracted_at FROM raw_coins_markets
    UNION ALL
    SELECT 'raw_global_stats', extracted_at FROM raw_global_stats
)
GROUP BY ALL
