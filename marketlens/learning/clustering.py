"""K-means over an array column, and coin segmentation by volatility, market cap and turnover."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from marketlens.analytics.returns import with_returns
from marketlens.session import materialize

PROFILE_FEATURES = ("mean_move", "log_cap", "log_turnover")


def with_clusters(
    df: DataFrame,
    features_col: str,
    num_clusters: int,
    output_col: str,
    good_enough: float = math.inf,
    attempts: int = 4,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return ``df`` with cluster labels in ``output_col``, along with the centroids. ``df`` is scanned several times.

    K-means can converge to a poor local optimum. While the mean squared distance to the centroids exceeds
    ``good_enough``, up to ``attempts`` seeds are tried and the lowest-cost model is kept. There are fewer than
    ``num_clusters`` clusters only if there are fewer distinct points.
    """
    if df.isEmpty():
        return df.withColumn(output_col, lit(0)), []
    points = df.withColumn("_point", array_to_vector(col(features_col)))
    if num_clusters == 1:
        return df.withColumn(output_col, lit(0)), [
            points.select(Summarizer.mean(points["_point"])).first()[0].toArray()
        ]
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        featuresCol="_point",
        predictionCol=output_col,
        solver="row",
        tol=0.005,
    )
    models = []
    for seed in range(1, attempts + 1):
        models.append(kmeans.setSeed(seed).fit(points))
        summary = models[-1].summary
        if math.isinf(good_enough) or summary.trainingCost <= good_enough * sum(
            summary.clusterSizes
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("_point"), best_model.clusterCenters()


def build_coin_profiles(price_history: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each coin's mean absolute log return, log mean market cap and log turnover (mean volume / mean cap)."""
    coin_stats = (
        with_returns(price_history)
        .groupBy("coin_id")
        .agg(
            expr("count(log_return) AS returns"),
            expr("avg(abs(log_return)) AS mean_move"),
            expr(
                "avg(double(market_cap_usd)) FILTER (WHERE market_cap_usd > 0) AS cap"
            ),
            expr("avg(double(volume_usd)) FILTER (WHERE volume_usd > 0) AS volume"),
        )
    )
    return coin_stats.filter(
        f"returns >= {min_returns:d} AND cap IS NOT NULL AND volume IS NOT NULL"
    ).selectExpr(
        "coin_id", "mean_move", "ln(cap) AS log_cap", "ln(volume / cap) AS log_turnover"
    )


def cluster_profiles(price_history: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each coin profile a ``cluster`` using standardized features. Constant features are standardized to 0."""
    profiles = materialize(build_coin_profiles(price_history))
    feature_stats = profiles.selectExpr(
        *(
            f"struct(avg({f}), if(min({f}) < max({f}), stddev_pop({f}), NULL))"
            for f in PROFILE_FEATURES
        )
    ).first()
    standardized = [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(PROFILE_FEATURES, feature_stats)
    ]
    points = profiles.withColumn("features", array(*standardized))
    half_total_variance = len(PROFILE_FEATURES) / 2
    clustered, _ = with_clusters(
        points, "features", num_clusters, "cluster", good_enough=half_total_variance
    )
    return clustered.drop("features")
