"""Models registered as temporary views, so that SQL in the same session can query them by name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlens.models import history, performance, staging


@dataclass(frozen=True)
class View:
    """A view name and the single-input model that defines it."""

    name: str
    model: Callable[[DataFrame], DataFrame]

    def publish(self, source: DataFrame) -> DataFrame:
        """Register the temporary view over ``source`` and return its lazily evaluated DataFrame."""
        df = self.model(source)
        df.createOrReplaceTempView(self.name)
        return df


COIN_MARKETS_VIEW = View("stg_coins_markets", staging.latest_markets)
GLOBAL_STATS_VIEW = View("stg_global_stats", staging.latest_global)
PRICE_HISTORY_VIEW = View("stg_price_history", staging.clean_price_history)
PRICE_ANALYSIS_VIEW = View("int_coin_price_analysis", performance.price_analysis)
ROLLING_METRICS_VIEW = View("int_coin_rolling_metrics", history.rolling_metrics)

ALL_VIEWS = (
    COIN_MARKETS_VIEW,
    GLOBAL_STATS_VIEW,
    PRICE_HISTORY_VIEW,
    PRICE_ANALYSIS_VIEW,
    ROLLING_METRICS_VIEW,
)


@dataclass(frozen=True)
class Views:
    """The DataFrames backing the five views."""

    coins: DataFrame
    totals: DataFrame
    prices: DataFrame
    analysis: DataFrame
    metrics: DataFrame


def publish_views(
    market_log: DataFrame, global_log: DataFrame, price_history: DataFrame
) -> Views:
    """Register all five views over the raw tables in dependency order."""
    coins = COIN_MARKETS_VIEW.publish(market_log)
    global_stats = GLOBAL_STATS_VIEW.publish(global_log)
    prices = PRICE_HISTORY_VIEW.publish(price_history)
    return Views(
        coins,
        global_stats,
        prices,
        PRICE_ANALYSIS_VIEW.publish(coins),
        ROLLING_METRICS_VIEW.publish(prices),
    )
