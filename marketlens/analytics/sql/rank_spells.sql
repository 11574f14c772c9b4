WITH spells AS (
    SELECT id AS coin_id, market_cap_rank, min(extracted_at) AS valid_from, count(*) AS observations
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at)
                  - row_number() OVER (PARTITION BY id, market_cap_rank ORDER BY extracted_at) AS island
        FROM $_observations
    )
    GROUP BY id, market_cap_rank, island
)
SELECT coin_id, market_cap_rank, lag(market_cap_rank) OVER coin AS previous_rank,
       valid_from, lead(valid_from) OVER coin AS valid_to, observations
FROM spells
WINDOW coin AS (PARTITION BY coin_id ORDER BY valid_from)
