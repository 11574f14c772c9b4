"""Queries over a directory of raw tables. Each function registers a temporary view and returns its DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.models import views
from marketlens.sources.folder import read_table
from marketlens.tables import GLOBAL_LOG, MARKET_LOG, PRICE_HISTORY


def latest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``stg_coins_markets``: the latest market observation for each coin."""
    return views.COIN_MARKETS_VIEW.publish(read_table(spark, data_dir, MARKET_LOG))


def latest_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``stg_global_stats``: the latest global market stats."""
    return views.GLOBAL_STATS_VIEW.publish(read_table(spark, data_dir, GLOBAL_LOG))


def clean_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``stg_price_history``: the daily history, excluding rows with a null price."""
    return views.PRICE_HISTORY_VIEW.publish(read_table(spark, data_dir, PRICE_HISTORY))


def price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``int_coin_price_analysis``: range, volatility, percentage of all-time high and turnover."""
    return views.PRICE_ANALYSIS_VIEW.publish(latest_markets(spark, data_dir))


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``int_coin_rolling_metrics``: returns, moving averages, volatility and price ranks."""
    return views.ROLLING_METRICS_VIEW.publish(clean_price_history(spark, data_dir))
