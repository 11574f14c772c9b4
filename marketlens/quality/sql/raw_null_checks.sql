WITH counted AS (
    SELECT 'raw_coins_markets' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_coins_markets
    UNION ALL BY NAME
    SELECT 'raw_global_stats' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_global_stats
    UNION ALL BY NAME
    SELECT 'raw_price_history' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_price_history
)
SELECT table_name, column_name, row_count, row_count - filled AS failures, filled = row_count AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
