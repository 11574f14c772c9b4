WITH coins AS (SELECT DISTINCT id AS coin_id FROM $load_markets_feed),
placed AS (SELECT coin_id, row_number() OVER (ORDER BY coin_id NULLS LAST) AS position FROM coins),
wanted AS (SELECT *, DATE '2024-01-16' + unnest(range(90))::INTEGER AS price_date FROM placed)
SELECT coin_id,
       CASE WHEN position <= 5 THEN position::INTEGER END AS request_position,
       count(*) FILTER (price_usd IS NULL) AS missing_days,
       min(price_date) FILTER (price_usd IS NULL) AS first_missing_date,
       any_value(last_price_date) AS last_price_date
FROM wanted
LEFT JOIN raw_price_history USING (coin_id, price_date)
LEFT JOIN (SELECT coin_id, max(price_date) AS last_price_date FROM $clean_price_history GROUP BY coin_id) USING (coin_id)
GROUP BY coin_id, position
