"""Daily price history and rolling metrics.

The history has one row per coin and day, so each coin's window partition is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from marketlens.functions.numeric import percent, percent_change, ratio, round_stddev
from marketlens.operators.recurrences import with_moving_sums
from marketlens.tables import HISTORY_MART

SHORT_WINDOW_ROWS = 7
LONG_WINDOW_ROWS = 30
WINDOW_SIZES = (SHORT_WINDOW_ROWS, LONG_WINDOW_ROWS)

# Columns joined into the mart from each coin's latest market row.
COIN_DETAIL_COLUMNS = ["coin_id", "coin_symbol", "coin_name", "all_time_high_usd"]


def coin_date_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by date."""
    return Window.partitionBy("coin_id").orderBy("price_date")


def date_range_window_sql(start_offset: int, end_offset: int) -> str:
    """Return a per-coin OVER clause spanning ``start_offset`` to ``end_offset`` days from the current row's date."""
    start, end = (
        f"{-days} PRECEDING" if days <= 0 else f"{days} FOLLOWING"
        for days in (start_offset, end_offset)
    )
    return f"OVER (PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN {start} AND {end})"


def rolling_metrics(prices: DataFrame, places: int = 2) -> DataFrame:
    """Compute the return, moving averages, rolling standard deviations and price rank for each day with a price.

    Window frames are row-based, so they span date gaps. Volatility is the standard deviation of the USD price, not of
    returns. The rank covers the coin's full history, including later dates. USD values have ``places`` decimals.
    """
    window_sql = "PARTITION BY coin_id ORDER BY price_date"
    windowed = (
        prices.selectExpr(
            "*",
            "double(price_usd) AS level",
            "int(volume_usd IS NOT NULL) AS has_volume",
            "bigint(rank() OVER (PARTITION BY coin_id ORDER BY price_usd DESC)) AS price_rank_desc",
        )
        .withColumn("previous_price", lag("price_usd").over(coin_date_window()))
        .selectExpr(
            "*",
            *(
                f"stddev_samp(level) OVER ({window_sql} ROWS {n - 1} PRECEDING) AS spread_{n}"
                for n in WINDOW_SIZES
            ),
        )
    )
    sum_specs = {
        **{f"price_sum_{n}": ("price_usd", n) for n in WINDOW_SIZES},
        **{f"prices_{n}": ("1", n) for n in WINDOW_SIZES},
        "volume_sum": ("volume_usd", SHORT_WINDOW_ROWS),
        "volumes": ("has_volume", SHORT_WINDOW_ROWS),
    }
    return with_moving_sums(windowed, "coin_id", "price_date", sum_specs).select(
        "coin_id",
        "price_date",
        "price_usd",
        "market_cap_usd",
        "volume_usd",
        percent_change("price_usd", "previous_price", 4).alias("daily_return_pct"),
        *(
            ratio(f"price_sum_{n}", f"prices_{n}", places).alias(f"price_{n}d_avg")
            for n in WINDOW_SIZES
        ),
        *(
            round_stddev(f"spread_{n}", "level", places).alias(f"volatility_{n}d")
            for n in WINDOW_SIZES
        ),
        ratio("volume_sum", "volumes", places).alias(
            f"volume_{SHORT_WINDOW_ROWS}d_avg"
        ),
        "price_rank_desc",
    )


def build_price_history(metrics: DataFrame, coins: DataFrame) -> DataFrame:
    """Build the price history mart: rolling metrics plus each coin's current details and price relative to its highs.

    Despite the column names, the high is not limited to 90 days: it is the coin's maximum price in ``metrics``.
    """
    max_price = F.max("price_usd").over(Window.partitionBy("coin_id"))
    enriched = metrics.withColumn("_peak", max_price).join(
        coins.select(*COIN_DETAIL_COLUMNS), "coin_id", "left"
    )
    return enriched.withColumns(
        {
            "is_90d_high": expr("price_rank_desc = 1"),
            "pct_from_90d_high": percent_change("price_usd", "_peak", 2),
            "pct_of_ath": percent("price_usd", "all_time_high_usd", 2),
        }
    ).selectExpr(*HISTORY_MART.columns)
