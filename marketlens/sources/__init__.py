"""Data sources and sinks: landed Parquet files, the three JSON feeds and the warehouse."""
