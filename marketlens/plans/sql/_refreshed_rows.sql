-- The table and coin of every row stored after a whole run. Each step shadows the tables that it changes.
WITH loaded_markets AS $load_markets_feed,
loaded_totals AS $load_global_feed,
loaded_history AS $load_chart_feed
SELECT * FROM (
    WITH raw_coins_markets AS (FROM loaded_markets WHERE extracted_at >= TIMESTAMP '2024-01-16'),
    raw_global_stats AS (FROM loaded_totals WHERE extracted_at >= TIMESTAMP '2024-01-16'),
    raw_price_history AS (FROM loaded_history),
    advanced AS $snapshot_coin_ranks
    SELECT * FROM (
        WITH coin_rank_snapshot AS (FROM advanced)
        SELECT 'raw_coins_markets' AS table_name, id AS coin_id, false AS is_failed_check FROM raw_coins_markets
        UNION ALL SELECT 'raw_global_stats', NULL, false FROM raw_global_stats
        UNION ALL SELECT 'raw_price_history', coin_id, false FROM raw_price_history
        UNION ALL SELECT 'coin_rank_snapshot', coin_id, false FROM coin_rank_snapshot
        UNION ALL SELECT 'fct_coin_performance', coin_id, false FROM $build_coin_performance
        UNION ALL SELECT 'fct_coin_price_history', coin_id, false FROM $build_price_history
        UNION ALL SELECT 'fct_coin_rank_changes', coin_id, false FROM $build_rank_changes
        UNION ALL SELECT table_name, NULL, true FROM $quality_suite WHERE NOT passed
    )
)
