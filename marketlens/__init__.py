"""A crypto market data warehouse on Spark that builds tested marts and reports from polled JSON feeds."""

__version__ = "0.1.0"
