SELECT * FROM $upsert_price_records
