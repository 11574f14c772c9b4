"""Shared helpers for the operators that group distinct values into near-duplicate clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit

from marketlens.operators.groups import (
    group_aggregates_by_salt,
    salt,
    with_group_aggregate,
)


def salt_groups(
    df: DataFrame, group_columns: Sequence[str], salt_by: str, part_rows: int
) -> DataFrame:
    """Salt each group into ``parts`` of about ``part_rows`` rows, and assign every row a ``part``."""
    with_size = with_group_aggregate(df, group_columns, "_size", F.sum, lit(1), salt_by)
    with_parts = with_size.withColumn("parts", ceil(col("_size") / part_rows))
    return with_parts.withColumn(
        "part", expr(f"pmod(xxhash64({salt_by}), parts)")
    ).drop("_size")


def join_components(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each member (``key``, ``node``) to its node's columns, and add its component's minimum key as ``first``.

    ``nodes`` has a ``component`` for each node that belongs to another node's component. Members are aggregated by salt
    to avoid skew, so neither a node with many members nor a component with many nodes ends up in a single task.
    """
    salted = members.withColumn("_salt", salt("key"))
    partials = (
        salted.groupBy("node", "_salt")
        .agg(F.min("key").alias("_least"))
        .join(nodes, "node", "left")
    )
    partials = partials.withColumn("component", coalesce("component", "node"))
    min_keys = group_aggregates_by_salt(
        partials, ["component"], first=(F.min, "_least")
    )
    partials = partials.drop("_least").join(min_keys, ["component", "_salt"])
    return salted.join(partials, ["node", "_salt"]).drop("_salt", "component")
