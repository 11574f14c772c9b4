"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each step connects a node's neighbours to the
smallest of them, which shortens long paths geometrically and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marketlens.operators.groups import with_group_aggregate
from marketlens.session import materialize


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Label each ``node`` in an edge list with its ``component``, the smallest connected node. Roots are omitted."""
    edges = df.selectExpr(
        f"greatest({src_column}, {dst_column}) AS high",
        f"least({src_column}, {dst_column}) AS low",
    )
    edges = materialize(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges.selectExpr("high AS node", "low AS component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours = with_group_aggregate(
        _symmetrize_edges(edges),
        ["node"],
        "least",
        F.min,
        "neighbour",
        spread_by="neighbour",
    )
    return neighbours.filter("neighbour > node").selectExpr(
        "neighbour AS high", "least(node, least) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_aggregate(
        edges, ["high"], "least", F.min, "low", spread_by="low"
    )
    return smaller_neighbours.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND any(neighbour < node) AS unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
