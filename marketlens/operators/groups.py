"""Join group-level or table-level values onto each row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, explode, expr

NUM_SALTS = 4096

AggregateFunction = Callable[[Column | str], Column]


def salt(spread_by: str) -> Column:
    """Return a salt in ``[0, NUM_SALTS)``. It is hash-based, so it is deterministic across task retries."""
    return expr(f"pmod(hash({spread_by}), {NUM_SALTS})")


def with_group_aggregates(
    df: DataFrame,
    group_columns: Sequence[str],
    spread_by: str,
    **aggregates: tuple[AggregateFunction, Column | str],
) -> DataFrame:
    """Add a group-level aggregate for each ``name=(agg_func, column)``. Rows with a null group key get null.

    Unlike a window function, this salts each group by the hash of ``spread_by`` and merges only the partial results.
    Each function must therefore support two-stage aggregation, as ``min`` and ``sum`` do.
    """
    salted = df.withColumn("_salt", salt(spread_by))
    return salted.join(
        group_aggregates_by_salt(salted, group_columns, **aggregates),
        [*group_columns, "_salt"],
        "left",
    ).drop("_salt")


def group_aggregates_by_salt(
    salted: DataFrame,
    group_columns: Sequence[str],
    **aggregates: tuple[AggregateFunction, Column | str],
) -> DataFrame:
    """Return one row per distinct group and ``_salt``, with aggregates computed over the whole group."""
    partial_aggs = salted.groupBy(*group_columns, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    merge_exprs = [
        agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
    ]
    final_aggs = partial_aggs.groupBy(*group_columns).agg(
        collect_list("_salt").alias("_salt"), *merge_exprs
    )
    return final_aggs.withColumn("_salt", explode("_salt"))


def with_group_aggregate(
    df: DataFrame,
    group_columns: Sequence[str],
    output_column: str,
    agg_func: AggregateFunction,
    value_column: Column | str,
    spread_by: str,
) -> DataFrame:
    """Add a single group-level aggregate. See ``with_group_aggregates``."""
    return with_group_aggregates(
        df, group_columns, spread_by, **{output_column: (agg_func, value_column)}
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join to a ``lookup`` with one row per key, salting the join to spread skewed keys across tasks.

    Each lookup row is replicated only for the salts that occur with its key, so a rare key needs just one copy.
    """
    salted = df.withColumn("_salt", salt(spread_by))
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], "left").drop("_salt")


def cross_join_single_row(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``single_row``, which must have at most one row. If it is empty, so is the result."""
    scalar_subquery = single_row.selectExpr("struct(*)").scalar()
    return (
        df.withColumn("_single", scalar_subquery)
        .filter("_single IS NOT NULL")
        .select("*", "_single.*")
        .drop("_single")
    )
