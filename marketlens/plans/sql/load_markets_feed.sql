SELECT * FROM raw_coins_markets UNION ALL SELECT * FROM $stream_markets_ingest
