"""Models fitted to historical data: trends, common factors, coin clustering, forecasts and quote anomaly scores."""
