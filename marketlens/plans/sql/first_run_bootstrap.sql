WITH raw_coins_markets AS (FROM $stream_markets_ingest WHERE extracted_at >= TIMESTAMP '2024-01-16'),
raw_global_stats AS (FROM $stream_global_ingest WHERE extracted_at >= TIMESTAMP '2024-01-16')
SELECT * FROM $build_coin_performance
