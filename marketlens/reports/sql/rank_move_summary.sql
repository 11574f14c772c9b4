SELECT count(*) AS total_changes,
       count(*) FILTER (current_rank < previous_rank) AS moving_up,
       count(*) FILTER (current_rank > previous_rank) AS moving_down
FROM $recent_rank_moves
