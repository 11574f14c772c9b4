"""Entry points that run each model on a folder of tables."""

import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from marketlens.learning import (
    clustering,
    comovement,
    forecasts,
    sectors,
    suspects,
    trend,
)
from marketlens.plans.workspace import create_workspace
from marketlens.session import materialize
from marketlens.sources.folder import read_table
from marketlens.tables import FORECAST_SCORES, MARKET_LOG, PRICE_HISTORY

# First day of the holdout period. A fixed default keeps metrics comparable between runs.
DEFAULT_CUTOFF = date(2024, 3, 1)


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each coin's growth trend over its last 90 days and project it one week ahead."""
    return trend.fit_price_trends(read_table(spark, data_dir, PRICE_HISTORY))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's loading on the common market factor."""
    return comovement.compute_market_loadings(
        read_table(spark, data_dir, PRICE_HISTORY)
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coin pairs with highly correlated returns, such as bridged versions of the same asset."""
    return comovement.find_correlated_pairs(read_table(spark, data_dir, PRICE_HISTORY))


def discover_coin_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into sectors by their residual returns after removing the market factor."""
    return sectors.discover_sectors(read_table(spark, data_dir, PRICE_HISTORY))


def cluster_coin_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into four segments by volatility, market cap and turnover."""
    return clustering.cluster_profiles(read_table(spark, data_dir, PRICE_HISTORY))


def _publish_forecast_metrics(
    spark: SparkSession, data_dir: str, name: str, forecast: forecasts.Forecast
) -> DataFrame:
    """Store and print the holdout metrics, register them as the view ``<name>_scores`` and return the predictions."""
    metrics = [
        struct(lit(metric), lit(value).cast("double"))
        for metric, value in forecast.scores.items()
    ]
    metrics_df = (
        spark.range(1, numPartitions=1)
        .select(inline(array(*metrics)))
        .toDF(*FORECAST_SCORES.columns)
    )
    warehouse = create_workspace(spark, data_dir)
    warehouse.publish(warehouse.open(FORECAST_SCORES).replace(metrics_df))
    warehouse.read(FORECAST_SCORES).createOrReplaceTempView(f"{name}_scores")
    print(f"Held-out scores of the {name} forecast: {forecast.scores}", file=sys.stderr)
    return forecast.predictions


def forecast_volatility(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast next-week volatility for each holdout day. Model and baseline errors go to ``volatility_scores``."""
    forecast = forecasts.forecast_volatility(
        read_table(spark, data_dir, PRICE_HISTORY), cutoff
    )
    return _publish_forecast_metrics(spark, data_dir, "volatility", forecast)


def predict_price_direction(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a price increase per coin and holdout day. Metrics go to ``direction_scores``."""
    forecast = forecasts.predict_direction(
        read_table(spark, data_dir, PRICE_HISTORY), cutoff
    )
    return _publish_forecast_metrics(spark, data_dir, "direction", forecast)


def score_suspect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every logged quote to catch feed errors that rule-based checks miss."""
    market_log = read_table(spark, data_dir, MARKET_LOG)
    price_history = read_table(spark, data_dir, PRICE_HISTORY)
    log_ratios = materialize(suspects.compare_quotes(market_log, price_history))
    return suspects.score_quotes(log_ratios, suspects.fit_baselines(log_ratios))
