WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY valid_from) AS n FROM coin_rank_snapshot)
SELECT this.coin_id, this.coin_name, this.coin_symbol,
       this.market_cap_rank AS current_rank,
       earlier.market_cap_rank AS previous_rank,
       this.market_cap_rank - earlier.market_cap_rank AS rank_change,
       CASE sign(rank_change) WHEN -1 THEN '📈 UP' WHEN 1 THEN '📉 DOWN' ELSE '➡️ UNCHANGED' END AS direction,
       abs(rank_change) AS positions_moved,
       this.price_usd AS price_at_change, this.market_cap_usd AS market_cap_at_change,
       this.valid_from AS changed_at, this.valid_to AS valid_until, this.valid_to IS NULL AS is_current
FROM numbered AS this
JOIN numbered AS earlier ON earlier.coin_id IS NOT DISTINCT FROM this.coin_id AND earlier.n = this.n - 1
WHERE earlier.market_cap_rank IS NOT NULL
