"""Co-movement analysis: market factor loadings and highly correlated coin pairs.

Each coin is represented by a centred, L2-normalized vector of its recent daily log returns, so the dot product of two
vectors is their correlation. All matrices are days by days, never coins by coins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from marketlens.analytics.returns import get_latest_price_date, compute_recent_returns
from marketlens.operators.similarity import find_similar_pairs
from marketlens.operators.vectors import (
    dot,
    principal_axes,
    l2_normalize,
    vector_literal,
)
from marketlens.session import materialize


def build_complete_return_vectors(price_history: DataFrame, days: int) -> DataFrame:
    """Build a normalized ``vector`` for each coin with complete, non-constant returns over the last ``days`` days."""
    series = (
        compute_recent_returns(
            price_history, get_latest_price_date(price_history), days
        )
        .groupBy("coin_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(price_date, log_return))).log_return AS returns"
            ),
            expr("avg(log_return) AS mean"),
            expr(
                f"count(*) = {days:d} AND min(log_return) < max(log_return) AS complete"
            ),
        )
    )
    centred = series.filter("complete").selectExpr(
        "coin_id", "transform(returns, r -> r - mean) AS vector"
    )
    return l2_normalize(centred, "vector", "length").drop("length")


def compute_market_loadings(price_history: DataFrame, days: int = 60) -> DataFrame:
    """Compute each coin's correlation with the first principal component, and the explained variance ratio."""
    vectors = materialize(build_complete_return_vectors(price_history, days))
    components, _ = principal_axes(vectors, "vector", days, 1)
    loading = dot("vector", vector_literal(components[:, 0]))
    loading_sum, explained_ratio = vectors.agg(
        F.sum(loading), avg(F.pow(loading, 2))
    ).first()
    oriented_loading = -loading if loading_sum and loading_sum < 0 else loading
    return vectors.select(
        "coin_id",
        oriented_loading.alias("loading"),
        lit(explained_ratio).cast("double").alias("explained_share"),
    )


def find_correlated_pairs(
    price_history: DataFrame, days: int = 60, threshold: float = 0.95
) -> DataFrame:
    """Find coin pairs with return correlation of at least ``threshold``. May miss pairs, but has no false positives."""
    pairs = find_similar_pairs(
        build_complete_return_vectors(price_history, days),
        "coin_id",
        "vector",
        days,
        threshold,
    )
    return pairs.selectExpr(
        "first AS coin_a", "second AS coin_b", "cosine AS correlation"
    )
