"""Sector discovery: cluster coins by their residual returns after removing the market factor.

Each coin is represented by a vector with one entry per day of the full history. All matrices are days by days, never
coins by coins.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    expr,
    get,
    row_number,
    sqrt,
    transform,
    try_divide,
)

from marketlens.analytics.returns import compute_daily_returns, filter_positive_prices
from marketlens.learning.clustering import with_clusters
from marketlens.operators.vectors import (
    dot,
    principal_axes,
    l2_normalize,
    sparse_to_dense,
    multiply_by_matrix,
    vector_literal,
)
from marketlens.session import materialize

# Clip returns at this multiple of the coin's median nonzero absolute return, so a bad tick cannot determine a sector.
_RETURN_CLIP_LIMIT = 4

# Clip residuals at this many standard deviations, so a one-day glitch across many coins cannot form a sector.
_RESIDUAL_CLIP_LIMIT = 2

# A component is significant if its eigenvalue exceeds the corresponding one for uncorrelated coins by this factor.
_NOISE_MARGIN = 1.05


def discover_sectors(
    price_history: DataFrame, num_sectors: int | None = None, min_days: int = 30
) -> DataFrame:
    """Assign every coin a ``sector``, or null if its price is constant or it has fewer than ``min_days`` returns.

    Residual returns are projected onto their leading principal components, which removes most idiosyncratic noise, and
    then clustered. By default, ``num_sectors`` is derived from the number of significant components.

    ``market_correlation`` is the coin's correlation with the market factor. ``sector_affinity`` is its cosine
    similarity to its sector's centroid in the reduced space; a low value means the coin fits no sector well.
    """
    dates = filter_positive_prices(price_history).select("price_date").distinct()
    calendar = materialize(
        dates.withColumn("day", row_number().over(Window.orderBy("price_date")) - 1)
    )
    dim = max(calendar.count(), 2)
    residuals = materialize(
        _remove_market_factor(
            materialize(_build_normalized_returns(price_history, calendar, min_days)),
            dim,
        )
    )

    vectors = residuals.select(
        "coin_id",
        "market_correlation",
        sparse_to_dense("days", "moves", dim).alias("vector"),
    )
    components, eigenvalues = principal_axes(vectors, "vector", dim, dim)
    # Removing the market factor also removes the mean across sectors, so k sectors span k - 1 dimensions.
    num_sectors = num_sectors or 1 + _count_significant_components(
        residuals, eigenvalues
    )
    reduced = vectors.withColumn(
        "vector", multiply_by_matrix("vector", components[:, : max(2, num_sectors - 1)])
    )
    points = materialize(l2_normalize(reduced, "vector", "length"))
    clustered, centroids = with_clusters(
        points, "vector", num_sectors, "sector", good_enough=0.1, attempts=3
    )

    centroid = get(
        array(*map(vector_literal, centroids)).cast("array<array<double>>"), "sector"
    )
    affinity = try_divide(dot("vector", centroid), sqrt(dot(centroid, centroid)))
    # Small enough to broadcast: one row per sector.
    sector_sizes = broadcast(
        clustered.groupBy("sector").agg(count("*").alias("sector_size"))
    )
    assignments = clustered.join(sector_sizes, "sector").select(
        "coin_id",
        "sector",
        "sector_size",
        "market_correlation",
        affinity.alias("sector_affinity"),
    )
    return (
        price_history.select("coin_id").distinct().join(assignments, "coin_id", "left")
    )


def _build_normalized_returns(
    price_history: DataFrame, calendar: DataFrame, min_days: int
) -> DataFrame:
    """Build each eligible coin's clipped, centred, L2-normalized returns (``moves``) and their indices (``days``)."""
    bound = f"{_RETURN_CLIP_LIMIT} * median(nullif(abs(log_return), 0)) OVER (PARTITION BY coin_id) AS bound"
    # The calendar is small enough to broadcast: one row per day.
    returns = (
        compute_daily_returns(price_history)
        .selectExpr("*", bound)
        .join(broadcast(calendar), "price_date")
    )
    returns_by_coin = returns.selectExpr(
        "*", "greatest(-bound, least(bound, log_return)) AS move"
    ).groupBy("coin_id")
    series = returns_by_coin.agg(
        expr("sort_array(collect_list(struct(day, move))) AS series"),
        expr("avg(move) AS mean"),
        expr(f"count(*) >= {min_days:d} AND min(move) < max(move) AS usable"),
    )
    centred_exprs = [
        "coin_id",
        "series.day AS days",
        "transform(series.move, move -> move - mean) AS moves",
    ]
    return l2_normalize(
        series.filter("usable").selectExpr(*centred_exprs), "moves", "length"
    ).drop("length")


def _remove_market_factor(returns: DataFrame, dim: int) -> DataFrame:
    """Regress each coin on the first principal component over its observed days and return L2-normalized residuals."""
    components, _ = principal_axes(
        returns.select(sparse_to_dense("days", "moves", dim).alias("vector")),
        "vector",
        dim,
        1,
    )

    def select_observed_days(factor: np.ndarray) -> Column:
        return transform("days", lambda day: vector_literal(factor)[day])

    loading_sum = returns.agg(
        F.sum(dot("moves", select_observed_days(components[:, 0])))
    ).first()[0]
    with_factor = returns.withColumn(
        "factor",
        select_observed_days(components[:, 0] * math.copysign(1, loading_sum or 1)),
    )
    fitted = l2_normalize(with_factor, "factor", "length").withColumn(
        "market_correlation", dot("moves", "factor")
    )
    residuals = fitted.withColumn(
        "moves", expr("zip_with(moves, factor, (m, f) -> m - market_correlation * f)")
    )
    limit = f"({_RESIDUAL_CLIP_LIMIT} / sqrt(size(moves)))"
    clip_expr = expr(
        f"transform(moves, move -> greatest(-{limit}, least({limit}, move)))"
    )
    clipped = l2_normalize(residuals, "moves", "length").withColumn("moves", clip_expr)
    return l2_normalize(clipped, "moves", "length").drop("length", "factor")


def _count_significant_components(residuals: DataFrame, eigenvalues: np.ndarray) -> int:
    """Count the leading ``eigenvalues`` that exceed those of the circularly shifted series.

    This is Horn's parallel analysis (1965). Shifting each series by its own offset preserves its gaps, volatility
    clustering and autocorrelation, and removes only the correlation between coins.
    """
    shifted = expr(
        "transform(moves, (move, at) -> moves[pmod(bigint(hash(coin_id)) + at, size(moves))])"
    )
    surrogates = residuals.select(
        sparse_to_dense("days", shifted, len(eigenvalues)).alias("vector")
    )
    _, noise_eigenvalues = principal_axes(
        surrogates, "vector", len(eigenvalues), len(eigenvalues)
    )
    return int(np.argmin(eigenvalues > _NOISE_MARGIN * noise_eigenvalues + 1e-9))
