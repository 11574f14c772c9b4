"""Per-coin daily time series metrics. Each needs one shuffle by coin; rows per coin are bounded by the date range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, row_number, struct, when

from marketlens.analytics.returns import compute_daily_returns, filter_positive_prices
from marketlens.functions.numeric import percent_change, to_price_units
from marketlens.models.history import (
    LONG_WINDOW_ROWS,
    SHORT_WINDOW_ROWS,
    WINDOW_SIZES,
    coin_date_window,
    date_range_window_sql,
)
from marketlens.models.staging import clean_price_history
from marketlens.operators.asof import forward_fill_daily
from marketlens.operators.recurrences import (
    with_exponential_averages,
    with_moving_sums,
    with_running_rank,
)

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
MAD_PER_SIGMA = 0.6745


def forward_fill_prices(price_history: DataFrame) -> DataFrame:
    """Forward-fill missing days between each coin's first and last price date. Filled rows have a null volume."""
    prices = clean_price_history(price_history).selectExpr(
        "coin_id",
        "price_date AS source_date",
        "price_usd",
        "volume_usd",
        "max(price_date) OVER (PARTITION BY coin_id) AS last_priced",
    )
    return forward_fill_daily(
        prices, ["coin_id"], "source_date", "price_date", until=col("last_priced")
    ).selectExpr(
        "coin_id",
        "price_date",
        "price_usd",
        "if(price_date = source_date, volume_usd, NULL) AS volume_usd",
        "source_date",
        "price_date <> source_date AS is_filled",
    )


def compute_rolling_high_low(price_history: DataFrame, days: int = 90) -> DataFrame:
    """Compute the high and low over the trailing ``days`` calendar days, without the mart's look-ahead bias."""
    # Spark rescans the window frame for every row, so compare an integer rank instead of a (decimal, date) pair.
    price_rank = row_number().over(
        Window.partitionBy("coin_id").orderBy("price_usd", "price_date")
    )
    window_sql = date_range_window_sql(1 - days, 0)
    high_column = f"high_{days}d"
    low_column = f"low_{days}d"
    extremes = (
        clean_price_history(price_history)
        .withColumn("standing", price_rank)
        .selectExpr(
            "coin_id",
            "price_date",
            "price_usd",
            f"max_by(price_usd, standing) {window_sql} AS {high_column}",
            f"min_by(price_usd, standing) {window_sql} AS {low_column}",
            f"max_by(price_date, standing) {window_sql} AS high_date",
        )
    )
    return extremes.withColumns(
        {
            f"is_{days}d_high": expr(f"price_usd = {high_column}"),
            f"pct_from_{days}d_high": percent_change("price_usd", high_column, 2),
        }
    )


def return_volatility(
    price_history: DataFrame, spans: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute the sample stddev of daily returns over rolling calendar-day windows, comparable across price levels."""
    return compute_daily_returns(price_history).selectExpr(
        "coin_id",
        "price_date",
        "return_pct",
        *(
            f"count(*) {date_range_window_sql(1 - days, 0)} AS returns_{days}d"
            for days in spans
        ),
        *(
            f"stddev_samp(return_pct) {date_range_window_sql(1 - days, 0)} AS return_volatility_{days}d"
            for days in spans
        ),
    )


def max_drawdown(price_history: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery dates (null if it never declined)."""
    running_peak = F.max(struct("price_usd", "price_date")).over(coin_date_window())
    prices = filter_positive_prices(price_history).withColumn("peak", running_peak)
    drawdown = struct(
        (to_price_units("price_usd") / to_price_units("peak.price_usd")).alias(
            "left_of_peak"
        ),
        "price_date",
        "peak",
    )
    worst_drawdown = F.min(when(expr("price_usd < peak.price_usd"), drawdown)).over(
        Window.partitionBy("coin_id")
    )
    is_recovered_sql = (
        "price_date > worst.price_date AND price_usd >= worst.peak.price_usd"
    )
    return (
        prices.withColumn("worst", worst_drawdown)
        .groupBy("coin_id")
        .agg(
            expr(
                "coalesce((min(worst.left_of_peak) - 1) * 100, 0D) AS max_drawdown_pct"
            ),
            expr("min(worst.peak.price_date) AS peak_date"),
            expr("min(worst.price_date) AS trough_date"),
            expr(f"min(price_date) FILTER (WHERE {is_recovered_sql}) AS recovery_date"),
        )
    )


def average_crossovers(
    price_history: DataFrame,
    short_rows: int = SHORT_WINDOW_ROWS,
    long_rows: int = LONG_WINDOW_ROWS,
) -> DataFrame:
    """Find the dates on which the moving average prices over ``short_rows`` and ``long_rows`` rows cross.

    The comparison uses exact sums. Dates with equal averages or fewer than ``long_rows`` rows of history are skipped.
    """
    window = coin_date_window()
    prices = clean_price_history(price_history).withColumn(
        "rows_so_far", row_number().over(window)
    )
    sum_specs = {
        "short_sum": ("price_usd", short_rows),
        "long_sum": ("price_usd", long_rows),
    }
    moving_sums = with_moving_sums(prices, "coin_id", "price_date", sum_specs)
    scaled_short_sql = f"short_sum * {long_rows:d}"
    scaled_long_sql = f"long_sum * {short_rows:d}"
    return (
        moving_sums.filter(
            f"rows_so_far >= {long_rows:d} AND {scaled_short_sql} <> {scaled_long_sql}"
        )
        .withColumn(
            "side",
            expr(f"if({scaled_short_sql} > {scaled_long_sql}, 'above', 'below')"),
        )
        .withColumn("side_before", lag("side").over(window))
        .filter("side <> side_before")
        .selectExpr(
            "coin_id",
            "price_date",
            "side",
            "price_usd",
            f"double(short_sum) / {short_rows:d} AS short_avg",
            f"double(long_sum) / {long_rows:d} AS long_avg",
        )
    )


def exponential_averages(
    price_history: DataFrame, spans: tuple[int, ...] = WINDOW_SIZES
) -> DataFrame:
    """Compute exponential moving averages over each coin's full price history. Spans are in rows, not days."""
    prices = clean_price_history(price_history).select(
        "coin_id", "price_date", "price_usd"
    )
    return with_exponential_averages(
        prices, "coin_id", "price_date", "price_usd", {f"ema_{n}": n for n in spans}
    )


def return_outliers(
    price_history: DataFrame,
    threshold: float = 3.5,
    min_returns: int = 30,
    min_mad: float = 1e-9,
) -> DataFrame:
    """Find daily log returns whose modified z-score, computed per coin, exceeds ``threshold`` in absolute value.

    Coins with fewer than ``min_returns`` returns or a median absolute deviation below ``min_mad`` are excluded.
    """
    window_sql = "OVER (PARTITION BY coin_id)"
    return (
        compute_daily_returns(price_history)
        .selectExpr(
            "*",
            f"log_return - median(log_return) {window_sql} AS distance",
            f"count(*) {window_sql} AS returns",
        )
        .filter(col("returns") >= min_returns)
        .selectExpr("*", f"median(abs(distance)) {window_sql} AS mad")
        .withColumn("score", expr(f"try_divide({MAD_PER_SIGMA}D * distance, mad)"))
        .select("coin_id", "price_date", "log_return", "mad", "score")
        .filter((col("mad") >= min_mad) & (F.abs("score") > threshold))
    )


def replay_daily_increments(price_history: DataFrame) -> DataFrame:
    """Compare each day's price rank when incrementally merged into the mart with its rank after a full rebuild.

    ``stale_flag`` marks days that were the high at merge time but have since been exceeded.
    """
    ranked = clean_price_history(price_history).selectExpr(
        "coin_id",
        "price_date",
        "price_usd",
        "bigint(rank() OVER (PARTITION BY coin_id ORDER BY price_usd DESC)) AS rank_after_rebuild",
    )
    return with_running_rank(
        ranked, "coin_id", "price_date", "rank_after_rebuild", "rank_when_loaded"
    ).selectExpr(
        "coin_id",
        "price_date",
        "price_usd",
        "rank_when_loaded",
        "rank_when_loaded = 1 AS high_when_loaded",
        "rank_after_rebuild",
        "rank_when_loaded = 1 AND rank_after_rebuild > 1 AS stale_flag",
    )
