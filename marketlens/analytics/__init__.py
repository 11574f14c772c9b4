"""Analytics beyond the marts: per-coin time series, daily market metrics, intraday polls and coin labels."""
