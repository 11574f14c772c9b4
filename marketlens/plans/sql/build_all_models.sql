SELECT 'stg_coins_markets' AS model_name, 'view' AS materialized,
       count(*) AS row_count, count(DISTINCT coin_id) AS coin_count
FROM $latest_markets
UNION ALL SELECT 'stg_global_stats', 'view', count(*), 0 FROM $latest_global
UNION ALL SELECT 'stg_price_history', 'view', count(*), count(DISTINCT coin_id) FROM $clean_price_history
UNION ALL SELECT 'int_coin_price_analysis', 'view', count(*), count(DISTINCT coin_id) FROM $price_analysis
UNION ALL SELECT 'int_coin_rolling_metrics', 'view', count(*), count(DISTINCT coin_id) FROM $rolling_metrics
UNION ALL SELECT 'fct_coin_performance', 'table', count(*), count(DISTINCT coin_id) FROM $build_coin_performance
UNION ALL SELECT 'fct_coin_price_history', 'table', count(*), count(DISTINCT coin_id) FROM $build_price_history
UNION ALL SELECT 'fct_coin_rank_changes', 'table', count(*), count(DISTINCT coin_id) FROM $build_rank_changes
