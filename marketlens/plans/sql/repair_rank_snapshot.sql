WITH chained AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY coin_id ORDER BY valid_from) AS successor,
           CASE WHEN successor IS NULL THEN NULL
                WHEN valid_to IS NULL THEN 'closed'
                WHEN valid_to > successor THEN 'shortened' END AS repair
    FROM coin_rank_snapshot
    WHERE coin_id IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)
)
SELECT * EXCLUDE (successor) REPLACE (CASE WHEN repair IS NULL THEN valid_to ELSE successor END AS valid_to) FROM chained
