SELECT coin_id, coin_name, previous_rank, current_rank, direction, positions_moved, changed_at
FROM $build_rank_changes
WHERE is_current
ORDER BY changed_at DESC, coin_id
