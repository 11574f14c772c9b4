SELECT DISTINCT ON (coin_id, price_date) * EXCLUDE (record_id)
FROM (FROM raw_price_history UNION ALL BY NAME FROM price_records)
ORDER BY record_id IS NULL, extracted_at DESC, record_id DESC
