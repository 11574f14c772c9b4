"""Dashboard tables and standard queries, returned as DataFrames that any front end can display."""
