"""Coin performance metrics, both absolute and relative to the overall market."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, date_add, least, lit, to_date

from marketlens.functions.numeric import percent, percent_change, ratio, round_decimal
from marketlens.models import staging
from marketlens.operators.asof import forward_fill_daily
from marketlens.operators.groups import cross_join_single_row
from marketlens.tables import DAILY_PERFORMANCE, PERFORMANCE_MART

RETENTION_DAYS = 90


def dominance() -> Column:
    """Return a coin's market cap as a percentage of the total reported by the feed (not a sum over logged coins)."""
    return percent("market_cap_usd", "total_market_cap_usd", 4)


def price_analysis(coins: DataFrame, places: int = 2) -> DataFrame:
    """Compute each coin's 24-hour range and volatility, percentage of its all-time high, and turnover.

    The USD range is rounded to ``places`` decimals, so by default it is 0 for very low-priced coins.
    """
    return coins.select(
        "coin_id",
        "coin_symbol",
        "coin_name",
        "price_usd",
        "market_cap_usd",
        "market_cap_rank",
        "volume_24h_usd",
        "high_24h_usd",
        "low_24h_usd",
        "price_change_pct_24h",
        "all_time_high_usd",
        round_decimal("high_24h_usd - low_24h_usd", places).alias("price_range_24h"),
        percent_change("high_24h_usd", "low_24h_usd", 2).alias("volatility_pct_24h"),
        percent("price_usd", "all_time_high_usd", 2).alias("pct_of_ath"),
        ratio("volume_24h_usd", "market_cap_usd", 4).alias("volume_to_mcap_ratio"),
        "extracted_at",
    )


def build_coin_performance(analysis: DataFrame, global_stats: DataFrame) -> DataFrame:
    """Build the performance mart from the price analysis and the latest global stats row. Empty without that row."""
    market_totals = global_stats.selectExpr(
        "total_market_cap_usd",
        "btc_dominance_pct",
        "market_cap_change_pct_24h AS global_mcap_change_pct_24h",
    )
    coins = cross_join_single_row(analysis, market_totals).withColumn(
        "coin_market_dominance_pct", dominance()
    )
    return coins.selectExpr(*PERFORMANCE_MART.columns)


def daily_performance(
    market_log: DataFrame, global_log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the performance mart's core columns as of the end of each day in an inclusive date range.

    Each day uses only the log rows within its retention period: those loaded on that day or in the previous 89 days.
    """
    lookback_days = RETENTION_DAYS - 1
    start = start_date - timedelta(days=lookback_days)
    end = end_date + timedelta(days=1)

    def filter_and_add_load_date(log: DataFrame) -> DataFrame:
        filtered = log.filter(
            f"extracted_at >= TIMESTAMP_NTZ '{start}' AND extracted_at < TIMESTAMP_NTZ '{end}'"
        )
        return filtered.withColumn("loaded_on", to_date("extracted_at"))

    def forward_fill(latest: DataFrame, key_columns: list[str]) -> DataFrame:
        until = least(date_add("loaded_on", lookback_days), lit(end_date))
        return forward_fill_daily(
            latest, key_columns, "loaded_on", "as_of_date", until
        ).filter(f"as_of_date >= DATE '{start_date}'")

    snapshot_columns = [
        "coin_id",
        "price_usd",
        "market_cap_usd",
        "market_cap_rank",
        "extracted_at",
        "loaded_on",
    ]
    valid_quotes = filter_and_add_load_date(market_log).filter("id IS NOT NULL")
    coins = forward_fill(
        staging.latest_markets(valid_quotes, snapshot_columns, per=["loaded_on"]),
        ["coin_id"],
    )
    global_stats = forward_fill(
        staging.get_latest_global_stats_per_period(
            filter_and_add_load_date(global_log), "loaded_on"
        ),
        [],
    )
    # Safe to broadcast: the global stats have one row per day in the range.
    joined = coins.join(
        broadcast(global_stats.select("as_of_date", "total_market_cap_usd")),
        "as_of_date",
    )
    return joined.withColumn("coin_market_dominance_pct", dominance()).selectExpr(
        *DAILY_PERFORMANCE.columns
    )
