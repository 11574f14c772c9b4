"""Cumulative calculations over series small enough for a single task to sort, such as one row per day."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct

# Small enough that the weights for the fastest decay (a factor of 1/3 per row) cannot overflow a double within a block.
_BLOCK_ROWS = 512


def with_moving_sums(
    df: DataFrame, key: str, order_col: str, sums: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add trailing sums. ``sums`` maps each output column to an exact numeric expression and a window size in rows.

    Spark recomputes a sliding frame for every row. Subtracting two running totals costs the same for any window size.
    """
    window_spec = f"PARTITION BY {key} ORDER BY {order_col}"
    total_cols = {expr: f"_total_of_{name}" for name, (expr, _) in sums.items()}
    running_sums = (
        f"sum({expr}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
        for expr, name in total_cols.items()
    )
    moving_sums = (
        f"{total_cols[expr]} - coalesce(lag({total_cols[expr]}, {size:d}) OVER ({window_spec}), 0) AS {name}"
        for name, (expr, size) in sums.items()
    )
    return (
        df.selectExpr("*", *running_sums)
        .selectExpr("*", *moving_sums)
        .drop(*total_cols.values())
    )


def with_exponential_averages(
    df: DataFrame, key: str, order_col: str, value_col: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add an exponential moving average (EMA) of ``value_col`` for each named span of at least 2 rows.

    The EMA is seeded with the first value and uses a smoothing factor of ``2 / (span + 1)``. In closed form, it is a
    rescaled running sum with exponentially growing weights. To avoid overflow, the sum restarts for each block of rows,
    and the final values of all preceding blocks are carried forward.
    """
    if min(spans.values()) < 2:
        raise ValueError("A span must be at least 2 rows.")
    window_spec = f"PARTITION BY {key} ORDER BY {order_col}"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    offset = f"(_row % {_BLOCK_ROWS})"
    decays = {name: f"({span - 1}D / {span + 1}D)" for name, span in spans.items()}

    def block_ema_expr(decay: str) -> str:
        term = f"if(_row = 0, 1, 1 - {decay}) * _value * pow({decay}, -{offset})"
        block_spec = f"PARTITION BY {key}, _row div {_BLOCK_ROWS} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING"
        return f"sum({term}) OVER ({block_spec}) * pow({decay}, {offset})"

    def full_ema_expr(name: str, decay: str) -> str:
        preceding_window = (
            f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        block_ends = f"collect_list(if({offset} = {_BLOCK_ROWS - 1}, {name}, NULL)) {preceding_window}"
        carry = f"aggregate({block_ends}, 0D, (total, block_end) -> total * pow({decay}, {_BLOCK_ROWS}) + block_end)"
        ema = f"{name} + {carry} * pow({decay}, {offset} + 1)"
        # Clamp to the running min and max so rounding errors cannot push the average outside the input range.
        return f"greatest(min(_value) {running_window}, least(max(_value) {running_window}, {ema}))"

    return (
        df.selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) - 1 AS _row",
            f"CAST({value_col} AS double) AS _value",
        )
        .withColumns(
            {name: F.expr(block_ema_expr(decay)) for name, decay in decays.items()}
        )
        .withColumns(
            {name: F.expr(full_ema_expr(name, decay)) for name, decay in decays.items()}
        )
        .drop("_row", "_value")
    )


def with_running_rank(
    df: DataFrame, key: str, order_col: str, final_rank_col: str, output_col: str
) -> DataFrame:
    """Add each row's expanding-window rank within its key, derived from its overall rank in ``final_rank_col``.

    No window function ranks over an expanding frame, and a self-join would shuffle every pair of rows. Instead, the
    ranks of each series are compared in a single vectorized operation.
    """

    @arrow_udf("array<bigint>")
    def compute_running_ranks(rank_lists: pa.Array) -> pa.Array:
        arrays = (
            rank_list.values.to_numpy().astype(np.int32) for rank_list in rank_lists
        )
        return pa.array(
            [1 + np.tril(ranks[:, None] > ranks).sum(axis=1) for ranks in arrays],
            pa.list_(pa.int64()),
        )

    other_cols = [column for column in df.columns if column not in (key, order_col)]
    return (
        df.groupBy(key)
        .agg(sort_array(collect_list(struct(order_col, *other_cols))).alias("row"))
        .withColumn(output_col, compute_running_ranks(f"row.{final_rank_col}"))
        .selectExpr(key, f"inline(arrays_zip(row, {output_col}))")
        .select(key, "row.*", output_col)
    )
