SELECT coin_id,
       count(*) FILTER (table_name = 'raw_coins_markets') AS log_rows,
       count(*) FILTER (table_name = 'raw_price_history') AS history_rows,
       count(*) FILTER (table_name = 'coin_rank_snapshot') AS snapshot_rows,
       count(*) FILTER (table_name = 'fct_coin_rank_changes') AS change_rows
FROM $_refreshed_rows
WHERE coin_id IS NOT NULL
GROUP BY coin_id
