"""Returns between consecutive calendar days. Unlike the mart's return, these never span a gap and are not rounded."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lag, when

from marketlens.functions.numeric import to_price_units
from marketlens.models.history import coin_date_window


def filter_positive_prices(price_history: DataFrame) -> DataFrame:
    """Keep rows with a positive price, so that division and logarithms are defined."""
    return price_history.filter("price_usd > 0")


def with_returns(price_history: DataFrame) -> DataFrame:
    """Filter to positive prices and add ``previous_price``, ``previous_cap``, ``return_pct`` and ``log_return``.

    The added columns are null unless the coin also has a positive price on the previous calendar day.
    """
    window = coin_date_window()
    is_consecutive = lag("price_date").over(window) == date_sub("price_date", 1)
    lag_columns = {
        "previous_price": "price_usd",
        "previous_cap": "market_cap_usd",
        "_previous_units": "_units",
    }
    return (
        filter_positive_prices(price_history)
        .withColumn("_units", to_price_units("price_usd"))
        .withColumns(
            {
                name: when(is_consecutive, lag(source).over(window))
                for name, source in lag_columns.items()
            }
        )
        .withColumn("_growth", expr("_units / _previous_units"))
        .selectExpr(
            "*", "(_growth - 1) * 100 AS return_pct", "ln(_growth) AS log_return"
        )
        .drop("_units", "_previous_units", "_growth")
    )


def compute_daily_returns(price_history: DataFrame) -> DataFrame:
    """Compute daily returns, dropping rows where the return is null."""
    return with_returns(price_history).filter("return_pct IS NOT NULL")


def get_latest_price_date(price_history: DataFrame) -> date:
    """Return the latest date with a positive price, or an arbitrary date if there is none, as no rows will match."""
    return filter_positive_prices(price_history).agg(F.max("price_date")).first()[
        0
    ] or date(1970, 1, 1)


def compute_recent_returns(
    price_history: DataFrame, end_date: date, days: int
) -> DataFrame:
    """Compute returns for the ``days`` calendar days through ``end_date``, scanning only those and the day before."""
    return compute_daily_returns(
        price_history.filter(
            col("price_date").between(end_date - timedelta(days=days), end_date)
        )
    )
