-- Each step of the run shadows the tables that it changes.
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
        SELECT *
        FROM (SELECT coin_id, coin_name, price_usd, market_cap_rank, coin_market_dominance_pct FROM $build_coin_performance)
        LEFT JOIN (
            SELECT DISTINCT ON (coin_id) coin_id, price_date, price_7d_avg, volatility_7d
            FROM $build_price_history ORDER BY price_date DESC
        ) USING (coin_id)
        LEFT JOIN (
            SELECT DISTINCT ON (coin_id) coin_id, changed_at, previous_rank, current_rank
            FROM $build_rank_changes WHERE positions_moved > 0 ORDER BY changed_at DESC
        ) USING (coin_id)
        LEFT JOIN (SELECT coin_id, min(valid_from) AS first_tracked_at FROM advanced GROUP BY coin_id) USING (coin_id)
        WHERE coin_id IS NOT NULL
    )
)
