"""Intraday analytics on the market log. The log can be heavily skewed by coin, so it is never grouped by coin alone."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    percentile_approx,
    sequence,
    size,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    unix_date,
    when,
)

from marketlens.functions.times import POLL_INTERVAL_MINUTES, as_utc, poll_start
from marketlens.models import staging
from marketlens.models.performance import dominance
from marketlens.operators.asof import join_as_of
from marketlens.operators.merge import join_null_safe
from marketlens.operators.top import asc_nulls_last, top_n, top_n_per_group

# Sketches with 2^14 entries are exact up to that cardinality and have a standard error of 0.8% above it.
SKETCH_SIZE_LOG2 = 14


def get_tracked_universe(market_log: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` coins by market cap per poll, using each coin's latest record in that poll."""
    poll_records = market_log.filter("id IS NOT NULL").withColumn(
        "poll_at", poll_start()
    )
    coins = staging.latest_markets(
        poll_records,
        ["poll_at", "coin_id", "market_cap_usd", "market_cap_rank"],
        per=["poll_at"],
    )
    top_coins = top_n_per_group(
        coins.filter("market_cap_usd IS NOT NULL"),
        ["poll_at"],
        [desc("market_cap_usd"), asc("coin_id")],
        count,
    )
    return top_coins.selectExpr(
        "poll_at",
        "position",
        "coin_id",
        "market_cap_usd",
        "market_cap_rank AS feed_rank",
    )


def history_universe(market_log: DataFrame, count: int = 5) -> DataFrame:
    """Return the coins to request daily history for: the first ``count`` ids in byte order, ignoring market cap."""
    coin_ids = market_log.selectExpr("id AS coin_id").distinct()
    return top_n(coin_ids, asc_nulls_last("coin_id"), count).select(
        "position", "coin_id"
    )


def history_requests(
    market_log: DataFrame, price_history: DataFrame, run_at: datetime, days: int = 90
) -> DataFrame:
    """Return each coin's ``history_universe`` position and missing price count for the ``days`` before ``run_at``."""
    run_date = as_utc(run_at).date()
    start_date = lit(run_date - timedelta(days=days))
    end_date = lit(run_date - timedelta(days=1))
    price_coverage = (
        staging.clean_price_history(price_history)
        .groupBy("coin_id")
        .agg(
            F.max("price_date").alias("last_price_date"),
            collect_list(
                when(col("price_date").between(start_date, end_date), col("price_date"))
            ).alias("priced_days"),
        )
    )
    missing_dates = array_except(
        sequence(start_date, end_date), coalesce("priced_days", array())
    )
    coins = (
        market_log.selectExpr("id AS coin_id")
        .distinct()
        .join(price_coverage, "coin_id", "left")
    )
    return join_null_safe(
        coins, history_universe(market_log), ["coin_id"], "left"
    ).select(
        "coin_id",
        col("position").alias("request_position"),
        size(missing_dates).cast("bigint").alias("missing_days"),
        array_min(missing_dates).alias("first_missing_date"),
        "last_price_date",
    )


def compute_dominance_history(
    market_log: DataFrame,
    global_log: DataFrame,
    tolerance: timedelta = timedelta(minutes=2 * POLL_INTERVAL_MINUTES),
) -> DataFrame:
    """Compute each observation's share of the total market cap, using an as-of join bounded by ``tolerance``."""
    totals = staging.get_latest_global_stats_per_period(
        global_log, "extracted_at"
    ).selectExpr("extracted_at AS global_at", "total_market_cap_usd")
    caps = staging.observations(market_log, ["market_cap_usd"]).select(
        "coin_id", "extracted_at", "market_cap_usd"
    )
    return join_as_of(caps, totals, "extracted_at", "global_at", tolerance).withColumn(
        "dominance_pct", dominance()
    )


def build_daily_candles(market_log: DataFrame) -> DataFrame:
    """Build daily OHLC candles per coin by quote event time. Duplicate and late loads do not affect the result.

    Volume is taken from the closing quote rather than summed, because it is already a rolling 24-hour total.
    """
    quotes = (
        staging.quotes(market_log)
        .filter("coin_id IS NOT NULL AND last_updated_at IS NOT NULL AND price_usd > 0")
        .groupBy("coin_id", "last_updated_at", "price_usd")
        .agg(F.max("volume_24h_usd").alias("volume"))
    )
    quote_sql = "struct(last_updated_at, price_usd, volume)"
    return quotes.groupBy(
        "coin_id", to_date("last_updated_at").alias("candle_date")
    ).agg(
        expr(f"min({quote_sql}).price_usd AS open_price"),
        expr("max(price_usd) AS high_price"),
        expr("min(price_usd) AS low_price"),
        expr(f"max({quote_sql}).price_usd AS close_price"),
        expr("count(*) AS quotes"),
        expr(f"max({quote_sql}).volume AS volume_24h_usd"),
    )


def compute_price_change_quantiles(
    market_log: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the daily p5, p50 and p95 of the 24-hour price change, with a rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        expr("double(price_change_pct_24h)"), [0.05, 0.5, 0.95], accuracy
    )
    return (
        market_log.filter("price_change_pct_24h IS NOT NULL")
        .groupBy(to_date("extracted_at").alias("extracted_date"))
        .agg(F.count("*").alias("row_count"), quantiles.alias("q"))
        .selectExpr(
            "extracted_date", "row_count", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )


def estimate_active_coins(market_log: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate distinct coin and quote counts per day, and the distinct coin count over the last ``trailing_days``.

    A single scan builds two theta sketches per day, which are insensitive to row order and duplicates. The trailing
    count is estimated from the union of the daily coin sketches.
    """

    def build_sketch_sql(*columns: str) -> str:
        not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"theta_sketch_agg(if({not_null_sql}, xxhash64({', '.join(columns)}), NULL), {SKETCH_SIZE_LOG2})"

    daily_sketches = market_log.groupBy(
        to_date("extracted_at").alias("extracted_date")
    ).agg(
        expr("count(*) AS row_count"),
        expr(f"{build_sketch_sql('id')} AS coin_sketch"),
        expr(
            f"theta_sketch_estimate({build_sketch_sql('id', 'last_updated')}) AS quotes"
        ),
    )
    trailing_window = Window.orderBy(unix_date("extracted_date")).rangeBetween(
        1 - trailing_days, 0
    )
    merged_sketch = theta_union_agg("coin_sketch", SKETCH_SIZE_LOG2).over(
        trailing_window
    )
    return daily_sketches.select(
        "extracted_date",
        "row_count",
        theta_sketch_estimate("coin_sketch").alias("coins"),
        "quotes",
        theta_sketch_estimate(merged_sketch).alias(f"coins_{trailing_days}d"),
    )
