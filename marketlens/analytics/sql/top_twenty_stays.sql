SELECT coin_id, min(valid_from) AS entered_at, left_at, min(market_cap_rank) AS best_rank, count(*) AS versions
FROM (
    SELECT *, min(valid_from) FILTER ((market_cap_rank <= 20) IS NOT TRUE)
                  OVER (PARTITION BY coin_id ORDER BY valid_from DESC) AS left_at
    FROM coin_rank_snapshot
    WHERE coin_id IS NOT NULL
)
WHERE market_cap_rank <= 20
GROUP BY coin_id, left_at
