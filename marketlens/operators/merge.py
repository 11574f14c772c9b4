"""Unions, plus joins and upserts with null-safe key matching."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from marketlens.operators.top import first_per_group, desc_nulls_first

# Limits the broadcast size to roughly 100 MB.
MAX_BROADCAST_IDS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the left side's key columns."""
    right_aliases = {column: f"_right_{column}" for column in join_keys}
    join_condition = expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def split_by_affected_range(
    target: DataFrame, updates: DataFrame, series_column: str, time_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into the rows that ``updates`` may replace and the unaffected rows.

    The upsert key must include ``series_column`` and ``time_column``. A series' affected range runs from its earliest
    to its latest time in ``updates``. There is only one range per series, so the ranges are broadcast to avoid
    shuffling ``target``. With more than ``MAX_BROADCAST_IDS`` series, all rows are treated as affected.
    """
    ranges = updates.groupBy(col(series_column).alias("_series")).agg(
        F.min(time_column).alias("_first"), F.max(time_column).alias("_last")
    )
    if ranges.count() > MAX_BROADCAST_IDS:
        return target, target.limit(0)
    in_range = expr(
        f"{series_column} <=> _series AND ({time_column} IS NULL OR {time_column} BETWEEN _first AND _last)"
    )
    return target.join(broadcast(ranges), in_range, "left_semi"), target.join(
        broadcast(ranges), in_range, "left_anti"
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key_columns: Sequence[str],
    recency_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``target``. Matching rows are fully replaced, even by nulls, and new keys are inserted.

    Updates are deduplicated by key, keeping the row with the greatest ``recency_columns``. ``target`` only goes through
    an anti-join, so it is neither sorted nor shuffled when Spark can broadcast the updated keys.
    """
    latest_updates = first_per_group(
        updates, key_columns, desc_nulls_first(*recency_columns or key_columns)
    ).selectExpr(*target.columns)
    return join_null_safe(
        target, updates.selectExpr(*key_columns).distinct(), key_columns, "left_anti"
    ).unionByName(latest_updates)
