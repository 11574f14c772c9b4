SELECT *,
       CASE WHEN coin_id IS NULL THEN 'null_key'
            WHEN valid_to <= valid_from THEN 'empty_period'
            WHEN valid_to IS NOT DISTINCT FROM next_valid_from THEN NULL
            WHEN valid_to IS NULL THEN 'left_open'
            WHEN next_valid_from IS NULL THEN 'no_open_version'
            WHEN valid_to > next_valid_from THEN 'overlap'
            ELSE 'gap' END AS problem
FROM (
    SELECT coin_id, valid_from, valid_to,
           if(coin_id IS NULL, NULL, lead(valid_from) OVER (PARTITION BY coin_id ORDER BY valid_from))
               AS next_valid_from
    FROM coin_rank_snapshot
)
WHERE problem IS NOT NULL
