SELECT (row_number() OVER (ORDER BY move.changed_at DESC, coin_id))::INTEGER AS position,
       coin_id, strftime(move.changed_at, '%Y-%m-%d %H:%M') AS changed_at, coin_name AS coin, coin_symbol AS symbol,
       previous_rank, current_rank, direction, positions_moved,
       printf('$%,.2f', price_at_change::VARCHAR::DOUBLE) AS price_at_change
FROM $build_rank_changes AS move
WHERE is_current
QUALIFY position <= 50
