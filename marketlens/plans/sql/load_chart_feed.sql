SELECT DISTINCT ON (coin_id, price_date) coin_id, price_date, price_usd, market_cap_usd, volume_usd, extracted_at
FROM (
    FROM raw_price_history
    UNION ALL BY NAME
    FROM $flatten_chart_points JOIN (SELECT response_id, extracted_at FROM chart_payloads) USING (response_id)
)
ORDER BY response_id IS NULL, extracted_at DESC, response_id DESC, position DESC
