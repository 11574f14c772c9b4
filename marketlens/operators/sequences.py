"""Skew-resistant window operations over each key's rows in time order.

A window partitioned only by key sends all of a key's rows to one task. These operators first partition by key and time
slice, which resolves all but the boundary rows. Only those rows, at most two per slice, are shuffled again to merge
the slices. Timestamps must be non-null and unique within a key; a null key is treated like any other key.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, isnull, lag, lead, struct, when

from marketlens.functions.times import period_number
from marketlens.operators.top import first_per_group

# A coin can be logged many times per second, but gets at most one version per pipeline run.
SLICE_WIDTH = timedelta(minutes=1)
VERSION_SLICE_WIDTH = timedelta(hours=6)


def deduplicate_by_key_and_time(
    rows: DataFrame,
    key: str,
    time: str,
    order_by: Sequence[Column],
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Keep the first row by ``order_by`` for each key and timestamp.

    The result is already partitioned by time slice, so the first window of this module's operators needs no shuffle.
    """
    time_slice = period_number(time, slice_width)
    sliced = rows.repartition(time_slice, key).withColumn("_slice", time_slice)
    return first_per_group(sliced, ["_slice", key, time], order_by).drop("_slice")


def with_neighbours(
    rows: DataFrame,
    key: str,
    time: str,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Add values from the previous and following rows of the same key, like ``lag`` and ``lead``.

    ``previous`` and ``following`` map each output column to its source column.
    """
    shift_specs = [
        (name, source, lag, "_first") for name, source in (previous or {}).items()
    ]
    shift_specs += [
        (name, source, lead, "_last") for name, source in (following or {}).items()
    ]

    slice_window = Window.partitionBy("_slice", key).orderBy(time)
    shifted = rows.withColumn("_slice", period_number(time, slice_width)).withColumns(
        {
            "_first": isnull(lag(time).over(slice_window)),
            "_last": isnull(lead(time).over(slice_window)),
            **{
                name: shift_fn(source).over(slice_window)
                for name, source, shift_fn, _ in shift_specs
            },
        }
    )
    flagged = shifted.withColumn("_at_end", expr("_first OR _last"))
    boundary_window = Window.partitionBy(key, "_at_end").orderBy(time, "_last")
    boundary_rows = flagged.filter("_at_end").withColumns(
        {
            name: when(
                col(boundary_flag), shift_fn(source).over(boundary_window)
            ).otherwise(col(name))
            for name, source, shift_fn, boundary_flag in shift_specs
        }
    )
    return (
        flagged.filter("NOT _at_end")
        .unionByName(boundary_rows)
        .drop("_slice", "_first", "_last", "_at_end")
    )


def collapse_runs(
    rows: DataFrame,
    key: str,
    time: str,
    tracked: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Collapse each run of a key's consecutive rows with equal ``tracked`` values (null-safe) into one row.

    Each run keeps the values of its first row, except for columns in ``aggregations``, which are aggregated over the
    run. These functions must support re-aggregation, as ``sum`` and ``min`` do. Adds ``previous``, a struct of the
    preceding run's tracked values, and ``ended_at``, the next run's start time; each is null if there is no such run.
    """
    # Put the higher-cardinality column first, because Spark only compares the first sort key cheaply.
    slice_keys = ["_slice", key]
    boundary_keys = [key, "_at_end"]

    def over(partition_cols: list[str]) -> str:
        return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {time})"

    def flag_run_starts(
        df: DataFrame, partition_cols: list[str], previous_expr: str
    ) -> DataFrame:
        flagged = df.withColumn("previous", expr(previous_expr)).withColumn(
            "_opens", expr("NOT previous <=> _state")
        )
        if not aggregations:
            return flagged
        run_window = Window.partitionBy(*partition_cols, "_run")
        numbered = flagged.withColumn(
            "_run", expr(f"count_if(_opens) {over(partition_cols)}")
        )
        return numbered.withColumns(
            {
                column: agg(column).over(run_window)
                for column, agg in aggregations.items()
            }
        )

    sliced = rows.withColumns(
        {"_slice": period_number(time, slice_width), "_state": struct(*tracked)}
    )
    partial_runs = (
        flag_run_starts(sliced, slice_keys, f"lag(_state) {over(slice_keys)}")
        .filter("_opens")
        .withColumn("ended_at", expr(f"lead({time}) {over(slice_keys)}"))
        .withColumn("_at_end", expr("previous IS NULL OR ended_at IS NULL"))
    )
    # A partial run that continues from an earlier slice is only needed to determine the run's end time.
    boundary_runs = (
        flag_run_starts(
            partial_runs.filter("_at_end"),
            boundary_keys,
            f"coalesce(previous, lag(_state) {over(boundary_keys)})",
        )
        .filter("_opens OR ended_at IS NOT NULL")
        .withColumn(
            "ended_at",
            expr(
                f"coalesce(ended_at, lead(if(_opens, {time}, ended_at)) {over(boundary_keys)})"
            ),
        )
        .filter("_opens")
    )
    runs = partial_runs.filter("NOT _at_end").unionByName(boundary_runs)
    return runs.selectExpr(
        *(f"_state.{c}" if c in tracked else c for c in rows.columns),
        "previous",
        "ended_at",
    )
