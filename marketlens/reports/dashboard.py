"""Reports over the marts, the snapshot and the latest global stats. Tie-breakers make every sort deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct

from marketlens.functions.display import (
    format_date,
    format_usd,
    format_usd_compact,
    format_datetime,
    format_percent,
    format_signed_percent,
)
from marketlens.models.ranks import DOWN, UP
from marketlens.operators.groups import with_group_aggregate
from marketlens.operators.top import asc_nulls_last, top_n, top_n_per_group

_COLUMN_LABELS = {
    "market_cap_rank": "rank",
    "coin_name": "name",
    "coin_symbol": "symbol",
}


def market_overview(global_stats: DataFrame) -> DataFrame:
    """Return the latest total market cap, dominance shares and 24-hour change, as numbers and formatted strings."""
    return global_stats.select(
        "total_market_cap_usd",
        "btc_dominance_pct",
        "eth_dominance_pct",
        "market_cap_change_pct_24h",
        "extracted_at",
        format_usd_compact("total_market_cap_usd", "T", 2).alias("total_text"),
        format_percent("btc_dominance_pct", 1).alias("btc_text"),
        format_percent("eth_dominance_pct", 1).alias("eth_text"),
        format_percent("market_cap_change_pct_24h", 2).alias("change_text"),
    )


def performance_table(performance: DataFrame) -> DataFrame:
    """Return all coins in the performance mart, sorted by rank and formatted for display."""
    sorted_df = performance.orderBy(*asc_nulls_last("market_cap_rank", "coin_id"))
    return sorted_df.withColumnsRenamed(_COLUMN_LABELS).select(
        "coin_id",
        *_COLUMN_LABELS.values(),
        format_usd("price_usd").alias("price_usd"),
        format_signed_percent("price_change_pct_24h", 2).alias("change_24h"),
        format_usd_compact("market_cap_usd", "B", 1).alias("market_cap_usd"),
        format_usd_compact("volume_24h_usd", "B", 1).alias("volume_24h"),
        format_percent("volatility_pct_24h", 2).alias("volatility"),
        format_percent("pct_of_ath", 1).alias("pct_of_ath"),
        format_percent("coin_market_dominance_pct", 2).alias("dominance"),
    )


def top_coins(performance: DataFrame, count: int = 5) -> DataFrame:
    """Return the top-ranked coins in the performance mart with their price change, volatility and market share."""
    return top_n(
        performance, asc_nulls_last("market_cap_rank", "coin_id"), count
    ).select(
        "position",
        "coin_id",
        "coin_name",
        "price_usd",
        "market_cap_rank",
        "price_change_pct_24h",
        "volatility_pct_24h",
        "coin_market_dominance_pct",
    )


def coin_picker(history: DataFrame) -> DataFrame:
    """List the coins in the price-history mart, sorted by name. ``selected_id`` is the ID the name resolves to."""
    # A struct key is never null, so Spark adds no null filter to one side of the join and computes the coins only once.
    coins_df = (
        history.select("coin_name", "coin_id")
        .distinct()
        .withColumn("label", struct("coin_name"))
    )
    with_first_id_df = with_group_aggregate(
        coins_df, ["label"], "first_id", F.min, "coin_id", spread_by="coin_id"
    )
    options_df = with_first_id_df.selectExpr(
        "coin_name", "coin_id", "if(coin_name IS NULL, NULL, first_id) AS selected_id"
    )
    return options_df.orderBy(*asc_nulls_last("coin_name", "coin_id"))


def resolve_coin_id(history: DataFrame, coin_name: str | None = None) -> str | None:
    """Return the ID for ``coin_name`` (default: the picker's first entry), or None if there is no match."""
    candidates_df = (
        history if coin_name is None else history.filter(col("coin_name") == coin_name)
    )
    first_row = (
        candidates_df.orderBy(*asc_nulls_last("coin_name", "coin_id"))
        .select("coin_id")
        .first()
    )
    return first_row and first_row.coin_id


def coin_series(history: DataFrame, coin_id: str | None) -> DataFrame:
    """Return one coin's full daily series for charts. The ID filter is pushed down through any windows to the scan."""
    return (
        history.filter(col("coin_id") == lit(coin_id))
        .select(
            "coin_id",
            "price_date",
            "price_usd",
            "price_7d_avg",
            "price_30d_avg",
            "volume_usd",
            "daily_return_pct",
            "volatility_7d",
        )
        .orderBy("price_date")
    )


def latest_prices(
    history: DataFrame, count: int = 7, coin_id: str | None = None
) -> DataFrame:
    """Return the latest ``count`` rows per coin from the price-history mart, optionally filtered to one coin."""
    prices_df = (
        history if coin_id is None else history.filter(col("coin_id") == coin_id)
    )
    return top_n_per_group(prices_df, ["coin_id"], [desc("price_date")], count).select(
        "coin_id",
        "coin_name",
        "price_date",
        "price_usd",
        "daily_return_pct",
        "price_7d_avg",
        "volatility_7d",
    )


def current_rankings(snapshot: DataFrame, count: int = 20) -> DataFrame:
    """Return the top-ranked current versions in the snapshot.

    ``tracked_since`` is when the version became valid, not when the coin was first seen.
    """
    top_ranked_df = top_n(
        snapshot.filter("valid_to IS NULL"),
        asc_nulls_last("market_cap_rank", "coin_id", "valid_from"),
        count,
    )
    return top_ranked_df.withColumnsRenamed(_COLUMN_LABELS).select(
        "position",
        "coin_id",
        *_COLUMN_LABELS.values(),
        format_usd("price_usd").alias("price_usd"),
        format_usd_compact("market_cap_usd", "B", 1).alias("market_cap_usd"),
        format_date("valid_from").alias("tracked_since"),
    )


def _newest_first() -> list[Column]:
    return [desc("changed_at"), *asc_nulls_last("coin_id")]


def recent_moves(rank_changes: DataFrame, count: int = 50) -> DataFrame:
    """Return the latest rank changes that are still current, formatted for display."""
    return top_n(rank_changes.filter("is_current"), _newest_first(), count).select(
        "position",
        "coin_id",
        format_datetime("changed_at").alias("changed_at"),
        expr("coin_name AS coin"),
        expr("coin_symbol AS symbol"),
        "previous_rank",
        "current_rank",
        "direction",
        "positions_moved",
        format_usd("price_at_change").alias("price_at_change"),
    )


def move_summary(rank_changes: DataFrame, count: int = 50) -> DataFrame:
    """Count the total, upward and downward rank changes in ``recent_moves``."""
    return recent_moves(rank_changes, count).selectExpr(
        "count(*) AS total_changes",
        f"count_if(direction = '{UP}') AS moving_up",
        f"count_if(direction = '{DOWN}') AS moving_down",
    )


def open_changes(rank_changes: DataFrame) -> DataFrame:
    """Return all current rank changes, newest first."""
    return (
        rank_changes.filter("is_current")
        .select(
            "coin_id",
            "coin_name",
            "previous_rank",
            "current_rank",
            "direction",
            "positions_moved",
            "changed_at",
        )
        .orderBy(*_newest_first())
    )
