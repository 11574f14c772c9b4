SELECT table_name,
       count(*) FILTER (NOT is_failed_check) AS row_count,
       count(DISTINCT coin_id) AS coin_count,
       count(*) FILTER (is_failed_check) AS failed_checks
FROM unnest([
    'raw_coins_markets', 'raw_global_stats', 'raw_price_history', 'coin_rank_snapshot',
    'fct_coin_performance', 'fct_coin_price_history', 'fct_coin_rank_changes'
]) AS stored (table_name)
LEFT JOIN $_refreshed_rows USING (table_name)
GROUP BY table_name
