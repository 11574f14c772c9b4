WITH upserted AS $upsert_price_records
SELECT * FROM (WITH raw_price_history AS (FROM upserted) FROM $build_price_history)
