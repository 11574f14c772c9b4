"""Exact running totals, ranks and medians within groups that are too large to sort in one task.

Values are assigned to narrow logarithmic buckets, a few thousand per group. Bucket totals give each bucket's cumulative
offset, so only the distinct values within a bucket are sorted together. Ties are pre-aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr

from marketlens.operators.groups import salt

# Each bucket is about 0.4% wide. The offset exceeds the absolute logarithm of any double, so buckets for positive and
# negative values never overlap.
_BANDS_PER_LOG_UNIT = 256
_LOG_OFFSET = 800


def running_totals(
    df: DataFrame,
    group_column: str,
    value_column: str,
    weights: Mapping[str, str],
    descending: bool = False,
    locate: str | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and distinct non-null value, with three sums for each named weight expression ``w``.

    ``w`` sums the rows with that value, ``w_before`` the group's preceding values, and ``w_total`` the whole group.
    With ``split_by``, a value gets one such row for each combination of those columns.

    ``locate`` is a predicate on these sums that selects the one or two values where a running total reaches a target.
    It is applied to bucket totals first, so rows in other buckets are pruned before the shuffle. Matching buckets are
    broadcast, so use it only with low-cardinality groups such as dates.
    """
    direction = "DESC" if descending else "ASC"
    magnitude = f"floor((ln(abs(CAST({value_column} AS double))) + {_LOG_OFFSET}) * {_BANDS_PER_LOG_UNIT})"
    bucketed = df.filter(f"{value_column} IS NOT NULL").selectExpr(
        "*",
        f"CASE WHEN {value_column} > 0 THEN {magnitude} WHEN {value_column} < 0 THEN -{magnitude} ELSE 0 END AS _band",
    )
    sum_exprs = [expr(f"sum({weight}) AS {name}") for name, weight in weights.items()]

    group_window = f"OVER (PARTITION BY {group_column} ORDER BY _band {direction})"
    buckets = bucketed.groupBy(group_column, "_band").agg(*sum_exprs)
    buckets = buckets.selectExpr(
        "*",
        *(f"sum({name}) {group_window} - {name} AS {name}_before" for name in weights),
        *(
            f"sum({name}) OVER (PARTITION BY {group_column}) AS {name}_total"
            for name in weights
        ),
    )
    if locate:
        buckets = broadcast(buckets.filter(locate).drop(*weights))
        value_totals = (
            bucketed.join(buckets, [group_column, "_band"])
            .groupBy(*buckets.columns, value_column, *split_by)
            .agg(*sum_exprs)
        )
    else:
        value_totals = (
            bucketed.groupBy(group_column, "_band", value_column, *split_by)
            .agg(*sum_exprs)
            .join(buckets.drop(*weights), [group_column, "_band"])
        )

    bucket_window = (
        f"PARTITION BY {group_column}, _band ORDER BY {value_column} {direction}"
    )
    running_sum = "sum({}) OVER (" + bucket_window + ")"
    tied_sum = (
        "sum({}) OVER (" + bucket_window + " RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    )
    value_totals = value_totals.selectExpr(
        group_column,
        value_column,
        *split_by,
        *(f"{tied_sum.format(name)} AS {name}" for name in weights),
        *(
            f"{name}_before + {running_sum.format(name)} - {tied_sum.format(name)} AS {name}_before"
            for name in weights
        ),
        *(f"{name}_total" for name in weights),
    )
    return value_totals.filter(locate) if locate else value_totals


def with_rank(
    df: DataFrame,
    group_column: str,
    value_column: str,
    output_column: str,
    spread_by: str,
) -> DataFrame:
    """Add the descending rank as ``output_column``: 1 plus the number of rows in the group with a greater value.

    The join is salted so that tied rows are spread across tasks. ``df`` is scanned three times.
    """
    salted = df.withColumn("_salt", salt(spread_by))
    value_counts = running_totals(
        salted,
        group_column,
        value_column,
        {"_rows": "1"},
        descending=True,
        split_by=["_salt"],
    )
    ranks = value_counts.selectExpr(
        group_column, value_column, "_salt", f"_rows_before + 1 AS {output_column}"
    )
    return salted.join(ranks, [group_column, value_column, "_salt"], "left").selectExpr(
        *df.columns, output_column
    )


def medians(
    df: DataFrame,
    group_column: str,
    value_column: str,
    output_column: str,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute each group's exact median as ``output_column``, plus any named ``sums``. ``df`` is scanned twice."""
    sums = sums or {}
    contains_median = (
        "2 * _rows_before <= _rows_total AND 2 * (_rows_before + _rows) >= _rows_total"
    )
    middle_values = running_totals(
        df, group_column, value_column, {"_rows": "1", **sums}, locate=contains_median
    )
    totals = [F.max(f"{name}_total").alias(name) for name in sums]
    return middle_values.groupBy(group_column).agg(
        *totals, avg(value_column).alias(output_column)
    )
