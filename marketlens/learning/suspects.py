"""Anomaly scoring for quotes in the market log.

A quote's price can be cross-checked against its 24-hour range, its market cap and supply, its two change fields, and
the chart feed's daily price. Each comparison is a log ratio whose baseline centre and spread are fitted to the log.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from marketlens.models import staging
from marketlens.models.history import date_range_window_sql
from marketlens.operators.groups import join_salted

# Quote columns used in the comparisons, keyed by alias.
_AMOUNT_COLUMNS = {
    "price": "price_usd",
    "high": "high_24h_usd",
    "low": "low_24h_usd",
    "change": "price_change_24h_usd",
    "change_pct": "price_change_pct_24h",
    "supply": "circulating_supply",
    "cap": "market_cap_usd",
    "volume": "volume_24h_usd",
}

# Maps each comparison name to two expressions that should be approximately equal.
COMPARISONS = {
    "price_vs_range": ("price", "(high + low) / 2"),
    "price_vs_cap": ("price * supply", "cap"),
    "price_vs_change": ("price", "(price - change) * (1 + change_pct / 100)"),
    "price_vs_history": ("price", "usual_price"),
    "cap_vs_history": ("cap", "usual_cap"),
    "volume_vs_history": ("volume", "usual_volume"),
    "high_vs_low": ("high", "low"),
}

# Clip log ratios here: beyond about 20x, a value is clearly wrong. Zero versus a positive amount also gets this limit.
_MAX_LOG_RATIO = 3

# Added to the numerator and denominator to avoid division by zero and give two zeros a ratio of 1.
_EPSILON = 1e-100

_QUOTE_COLUMNS = ["coin_id", "extracted_at", "last_updated_at", "price_usd"]

# Feeds round their values, so differences this small are never anomalous, however precise most quotes are.
_MIN_SPREAD = 0.02

# Width of the central 90% of a normal distribution, in standard deviations.
_QUANTILE_RANGE_SIGMAS = 3.29


@dataclass(frozen=True)
class Baseline:
    """The expected centre and spread of a comparison's log ratio."""

    centre: float
    spread: float


def compare_quotes(market_log: DataFrame, price_history: DataFrame) -> DataFrame:
    """Compute each comparison's log ratio for every logged quote, or null where an amount is missing.

    The join on coin and date is salted by load time to handle skew, as one coin may account for much of a day's data.
    """
    quotes = staging.quotes(market_log).selectExpr(
        *_QUOTE_COLUMNS,
        "to_date(coalesce(last_updated_at, extracted_at)) AS price_date",
        *(f"double({column}) AS {name}" for name, column in _AMOUNT_COLUMNS.items()),
    )
    joined = join_salted(
        quotes,
        _compute_reference_values(price_history),
        ["coin_id", "price_date"],
        "extracted_at",
    )
    ratios = joined.selectExpr(
        *_QUOTE_COLUMNS,
        *(
            f"({a} + {_EPSILON}) / ({b} + {_EPSILON}) AS {name}"
            for name, (a, b) in COMPARISONS.items()
        ),
    )
    limit = _MAX_LOG_RATIO
    log_ratio_exprs = (
        f"CASE WHEN {name} > exp({limit}) THEN {limit} WHEN {name} < exp(-{limit}) THEN -{limit} ELSE ln({name}) END"
        for name in COMPARISONS
    )
    return ratios.withColumns(dict(zip(COMPARISONS, map(expr, log_ratio_exprs))))


def _compute_reference_values(price_history: DataFrame) -> DataFrame:
    """Compute daily reference values. Price and cap use 3-day medians so history spikes do not flag valid quotes."""
    window = date_range_window_sql(-1, 1)

    def build_rolling_median(column: str) -> str:
        median = (
            f"sum({column}) {window} - min({column}) {window} - max({column}) {window}"
        )
        return f"if(count({column}) {window} = 3, {median}, {column})"

    positive_or_null = "if({0} > 0, double({0}), NULL)".format
    return price_history.selectExpr(
        "coin_id",
        "price_date",
        f"{positive_or_null('price_usd')} AS price",
        f"{positive_or_null('market_cap_usd')} AS cap",
        f"{positive_or_null('volume_usd')} AS usual_volume",
    ).selectExpr(
        "coin_id",
        "price_date",
        f"{build_rolling_median('price')} AS usual_price",
        f"{build_rolling_median('cap')} AS usual_cap",
        "usual_volume",
    )


def fit_baselines(log_ratios: DataFrame) -> dict[str, Baseline]:
    """Estimate each comparison's baseline from quantiles, which are robust to erroneous quotes."""
    quantiles_row = log_ratios.selectExpr(
        *(
            f"percentile_approx(if(abs({name}) < {_MAX_LOG_RATIO}, {name}, NULL), array(0.05, 0.5, 0.95), 1000)"
            for name in COMPARISONS
        )
    ).first()
    baselines = {}
    for name, quantiles in zip(COMPARISONS, quantiles_row):
        p05, median, p95 = quantiles or (0.0, 0.0, 0.0)
        baselines[name] = Baseline(
            median, max((p95 - p05) / _QUANTILE_RANGE_SIGMAS, _MIN_SPREAD)
        )
    return baselines


def score_quotes(
    log_ratios: DataFrame, baselines: Mapping[str, Baseline], threshold: float = 25.0
) -> DataFrame:
    """Score each quote by the L2 norm of its robust z-scores and report the comparison that deviates most.

    A wrong price affects several comparisons, so it scores higher than a wrong volume or 24-hour low. A quote with no
    available comparisons scores 0. The default ``threshold`` is high because market data is heavy-tailed.
    """
    z_scores = {
        name: F.abs(col(name) - baseline.centre) / baseline.spread
        for name, baseline in baselines.items()
    }
    sum_of_squares = " + ".join(f"coalesce({name} * {name}, 0)" for name in baselines)
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in baselines)
    return (
        log_ratios.withColumns(z_scores)
        .selectExpr(
            "*",
            f"sqrt({sum_of_squares}) AS suspicion_score",
            f"greatest({', '.join(baselines)}) AS largest",
        )
        .selectExpr(
            *_QUOTE_COLUMNS,
            "suspicion_score",
            f"suspicion_score > {threshold!r} AS is_suspect",
            f"CASE largest {when_clauses} END AS main_evidence",
        )
    )
