"""Volatility and price direction forecasts, trained before a cutoff date and evaluated from that date onward."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, percentile_approx

from marketlens.analytics.returns import compute_daily_returns
from marketlens.models.history import date_range_window_sql
from marketlens.session import materialize

DAYS_PER_WEEK = 7

# Added to volatility before the log transform to avoid log(0) when a price is constant.
_FLOOR = 1e-4

# Number of probability bins, which bounds the number of rows used to compute ROC AUC.
_SCORE_BINS = 100_000


@dataclass(frozen=True)
class Forecast:
    """Holdout predictions and their evaluation metrics by name. Undefined metrics are None."""

    predictions: DataFrame
    scores: dict[str, float | None]


def _fit_linear_scorer(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: list[str],
) -> Column:
    """Fit a linear model to ``label`` and return its linear predictor as a column expression."""
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(train_df)
    )
    terms = (
        col(feature) * weight
        for feature, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))


def forecast_volatility(price_history: DataFrame, cutoff: date) -> Forecast:
    """Forecast the standard deviation of each coin's log returns over the next week.

    The model is a log-log regression on return magnitudes over the last day, week, month and quarter. It is trained on
    weeks ending before ``cutoff``; if there are none, it falls back to the last week's mean absolute return. The
    metrics are the median absolute errors of the model and of a baseline that always predicts the training median.
    """
    feature_exprs = {
        "day": "abs(log_return)",
        "week": f"avg(abs(log_return)) {date_range_window_sql(-6, 0)}",
        "month": f"pow(avg(sqrt(abs(log_return))) {date_range_window_sql(-29, 0)}, 2)",
        "quarter": f"pow(avg(sqrt(abs(log_return))) {date_range_window_sql(-89, 0)}, 2)",
    }
    examples = materialize(
        compute_daily_returns(price_history)
        .selectExpr(
            "coin_id",
            "price_date",
            f"count(*) {date_range_window_sql(1 - DAYS_PER_WEEK, DAYS_PER_WEEK)} = {2 * DAYS_PER_WEEK} AS complete",
            f"stddev_samp(log_return) {date_range_window_sql(1, DAYS_PER_WEEK)} AS actual_volatility",
            *(
                f"ln({expr} + {_FLOOR}) AS {name}"
                for name, expr in feature_exprs.items()
            ),
        )
        .filter("complete")
    )
    train_df = examples.filter(
        col("price_date") < cutoff - timedelta(days=DAYS_PER_WEEK)
    )
    baseline = train_df.agg(percentile_approx("actual_volatility", 0.5)).first()[0]
    if baseline is None:
        log_forecast = col("week")
    else:
        labelled = train_df.withColumn(
            "label", F.expr(f"ln(actual_volatility + {_FLOOR})")
        )
        log_forecast = _fit_linear_scorer(
            LinearRegression(solver="normal", regParam=1e-3),
            labelled,
            list(feature_exprs),
        )

    forecast = greatest(exp(log_forecast) - _FLOOR, lit(0.0))
    predictions = examples.filter(col("price_date") >= cutoff).select(
        "coin_id",
        "price_date",
        "actual_volatility",
        forecast.alias("predicted_volatility"),
    )
    actual = col("actual_volatility")
    metrics = predictions.agg(
        percentile_approx(F.abs(actual - col("predicted_volatility")), 0.5).alias(
            "median_error"
        ),
        percentile_approx(F.abs(actual - lit(baseline)), 0.5).alias(
            "baseline_median_error"
        ),
    )
    return Forecast(predictions, metrics.first().asDict())


def predict_direction(price_history: DataFrame, cutoff: date) -> Forecast:
    """Predict the probability that a coin's price exceeds the previous day's, using only earlier data.

    The model is a logistic regression on the last two returns, scaled by the coin's mean absolute return, and on the
    share of recent zero returns. It is trained on days before ``cutoff``; unless both classes are present, every
    probability is 0.5. The metrics are ROC AUC and the mean squared error of the probabilities (Brier score).
    """

    def build_lag_feature(lag_days: int) -> str:
        lagged_return = (
            f"first(log_return) {date_range_window_sql(-lag_days, -lag_days)}"
        )
        return f"coalesce(tanh(try_divide({lagged_return}, 2 * avg(abs(log_return)) {date_range_window_sql(-14, -1)})), 0)"

    feature_exprs = {
        "yesterday": build_lag_feature(1),
        "day_before": build_lag_feature(2),
        "stillness": f"avg(if(log_return = 0, 1, 0)) {date_range_window_sql(-3, -1)}",
    }
    examples = materialize(
        compute_daily_returns(price_history)
        .selectExpr(
            "coin_id",
            "price_date",
            "price_usd > previous_price AS went_up",
            f"count(*) {date_range_window_sql(-1, -1)} = 1 AS complete",
            *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
        )
        .filter("complete")
    )
    train_df = examples.filter(col("price_date") < cutoff).withColumn(
        "label", F.expr("double(went_up)")
    )
    if train_df.selectExpr("min(label) < max(label)").first()[0]:
        log_odds = _fit_linear_scorer(
            LogisticRegression(regParam=1e-3, tol=1e-4), train_df, list(feature_exprs)
        )
    else:
        log_odds = lit(0.0)

    predictions = examples.filter(col("price_date") >= cutoff).select(
        "coin_id",
        "price_date",
        "went_up",
        (1 / (1 + exp(-log_odds))).alias("up_probability"),
    )
    return Forecast(
        predictions, _compute_classification_metrics(predictions).first().asDict()
    )


def _compute_classification_metrics(predictions: DataFrame) -> DataFrame:
    bins = predictions.groupBy(
        F.expr(f"floor(up_probability * {_SCORE_BINS}) AS step")
    ).agg(
        F.expr("double(count_if(went_up)) AS ups"),
        F.expr("double(count_if(NOT went_up)) AS downs"),
        F.expr("sum(pow(up_probability - double(went_up), 2)) AS squared_error"),
    )
    return bins.selectExpr(
        "*", "sum(downs) OVER (ORDER BY step) - downs / 2 AS downs_beaten"
    ).selectExpr(
        "try_divide(sum(ups * downs_beaten), sum(ups) * sum(downs)) AS area_under_roc",
        "try_divide(sum(squared_error), sum(ups + downs)) AS mean_squared_error",
    )
