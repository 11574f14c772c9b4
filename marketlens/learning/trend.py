"""Log-linear price trends for each coin."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marketlens.analytics.returns import filter_positive_prices


def fit_price_trends(
    price_history: DataFrame, days: int = 90, min_days: int = 7, horizon: int = 7
) -> DataFrame:
    """Fit a linear trend to log prices over each coin's own last ``days`` days and extrapolate ``horizon`` days ahead.

    The time axis uses calendar days, so gaps are preserved, and outliers are not removed. A constant price has zero
    growth and a null ``r_squared``.
    """
    points = filter_positive_prices(price_history).selectExpr(
        "coin_id",
        "price_date",
        "ln(price_usd) AS y",
        "datediff(price_date, max(price_date) OVER (PARTITION BY coin_id)) AS x",
    )
    has_variance = "min(y) < max(y)"
    fits = (
        points.filter(col("x") > -days)
        .groupBy("coin_id")
        .agg(
            expr("max(price_date) AS last_date"),
            expr("count(*) AS days"),
            expr(f"if({has_variance}, regr_slope(y, x), 0) AS daily_log_growth"),
            expr(f"if({has_variance}, least(regr_r2(y, x), 1), NULL) AS r_squared"),
            expr("regr_intercept(y, x) AS intercept"),
        )
    )
    projected_price = (
        f"exp(intercept + {horizon:d} * daily_log_growth) AS price_in_{horizon}_days"
    )
    return (
        fits.filter(col("days") >= min_days)
        .selectExpr("*", projected_price)
        .drop("intercept")
    )
