WITH coins AS $latest_markets,
performance AS $build_coin_performance,
moves AS $build_rank_changes,
nulls AS (
    SELECT 'stg_coins_markets' AS table_name,
           count(*) - count(COLUMNS(['coin_id', 'coin_symbol', 'price_usd', 'market_cap_rank']))
    FROM coins
    UNION ALL BY NAME
    SELECT 'stg_global_stats' AS table_name, count(*) - count(COLUMNS(['total_market_cap_usd', 'btc_dominance_pct']))
    FROM $latest_global
    UNION ALL BY NAME
    SELECT 'stg_price_history' AS table_name, count(*) - count(COLUMNS(['coin_id', 'price_date', 'price_usd']))
    FROM $clean_price_history
    UNION ALL BY NAME
    SELECT 'fct_coin_price_history' AS table_name, count(*) - count(COLUMNS(['coin_id', 'price_date', 'price_usd']))
    FROM $build_price_history
    UNION ALL BY NAME
    SELECT 'fct_coin_performance' AS table_name, count(*) - count(
               COLUMNS(['coin_id', 'coin_symbol', 'price_usd', 'market_cap_rank', 'coin_market_dominance_pct']))
    FROM performance
    UNION ALL BY NAME
    SELECT 'fct_coin_rank_changes' AS table_name,
           count(*) - count(COLUMNS(['coin_id', 'changed_at', 'current_rank', 'direction']))
    FROM moves
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT table_name, column_name, 'not_null' AS check_name, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'stg_coins_markets', 'coin_id', 'unique', count(coin_id)
    FROM (SELECT coin_id FROM coins GROUP BY coin_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_coin_performance', 'coin_id', 'unique', count(coin_id)
    FROM (SELECT coin_id FROM performance GROUP BY coin_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_coin_rank_changes', 'direction', 'accepted_values', count(DISTINCT direction)
    FROM moves
    WHERE direction NOT IN ('📈 UP', '📉 DOWN', '➡️ UNCHANGED')
)
