-- The factor is set by the first coin that stays within the limit once all larger ones are cut to it.
WITH trials AS (
    SELECT *, greatest(0.1, 1 / n) AS ceiling, (1 - (place - 1) * ceiling) / (total - ahead) AS factor
    FROM $_ranked_caps
)
SELECT price_date, coin_id, cap / total AS raw_weight,
       least(ceiling, cap * arg_min(factor, place) FILTER (cap * factor <= ceiling) OVER (PARTITION BY price_date))
           AS capped_weight
FROM trials
