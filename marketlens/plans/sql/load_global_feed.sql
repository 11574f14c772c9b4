SELECT * FROM raw_global_stats UNION ALL SELECT * FROM $stream_global_ingest
