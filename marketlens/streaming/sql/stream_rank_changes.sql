WITH coin_rank_snapshot AS $backfill_rank_snapshot SELECT * FROM $build_rank_changes
