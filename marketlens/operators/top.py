"""Top-N selection over a table or within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number


def desc_nulls_first(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls first."""
    return [F.desc_nulls_first(column) for column in columns]


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def max_struct(columns: Sequence[str]) -> Column:
    """Aggregate to a struct with the ``columns`` of the row that sorts first under ``desc_nulls_first``."""
    return expr(
        f"max(struct({', '.join(f'{column} IS NULL AS _no_{column}, {column}' for column in columns)}))"
    )


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so even the largest group shuffles only ``n`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n:d}")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group. As in ``top_n_per_group``, each task shuffles one row per group."""
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", position).filter("_position = 1").drop("_position")
    )
