SELECT * EXCLUDE (response_id, sound) FROM $_market_elements QUALIFY bool_and(sound) OVER (PARTITION BY response_id)
