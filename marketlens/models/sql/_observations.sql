-- One row per known coin and load time.
SELECT * FROM $_ordered_log WHERE id IS NOT NULL QUALIFY age = min(age) OVER (PARTITION BY id, extracted_at)
