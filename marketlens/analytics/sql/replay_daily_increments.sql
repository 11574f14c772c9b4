WITH priced AS $clean_price_history
SELECT this.coin_id, this.price_date, this.price_usd,
       1 + count(*) FILTER (higher.price_date < this.price_date) AS rank_when_loaded,
       rank_when_loaded = 1 AS high_when_loaded,
       1 + count(higher.price_date) AS rank_after_rebuild,
       high_when_loaded AND rank_after_rebuild > 1 AS stale_flag
FROM priced AS this
LEFT JOIN priced AS higher ON higher.coin_id = this.coin_id AND higher.price_usd > this.price_usd
GROUP BY this.coin_id, this.price_date, this.price_usd
