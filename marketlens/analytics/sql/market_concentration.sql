SELECT price_date, count(*) AS coins, total::DOUBLE AS total_cap_usd, arg_min(coin_id, place) AS leader_id,
       max(cap) / total * 100 AS leader_share_pct, sum(cap) FILTER (place <= 20) / total * 100 AS top20_share_pct,
       min(place) FILTER (10 * (ahead + cap) >= 9 * total) AS coins_for_90_pct, sum((cap / total) ** 2) AS herfindahl
FROM $_ranked_caps
GROUP BY price_date, total
