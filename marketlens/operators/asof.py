"""Point-in-time lookups: as-of joins and daily forward fill."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_sub,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
    pmod,
    sequence,
)

from marketlens.functions.times import period_number

_SALTS_PER_SLICE = 256


def join_as_of(
    events: DataFrame,
    readings: DataFrame,
    event_time: str,
    reading_time: str,
    tolerance: timedelta,
    bucket_width: timedelta = timedelta(minutes=5),
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Left join each event to the latest reading at or before it, within ``tolerance``.

    Readings must have unique timestamps. Each is replicated to the time buckets in which it can be the latest, which
    turns the range join into an equi-join on the bucket. If that yields at most ``broadcast_rows`` rows, they are
    broadcast to avoid shuffling the events. Otherwise the join is salted with a hash of each event, so that a hot
    bucket is spread across tasks. Both strategies return the same rows.
    """
    buckets = sequence(
        period_number(reading_time, bucket_width),
        period_number("_expires", bucket_width),
    )
    bucket_window = Window.partitionBy("_reading_slice").orderBy(reading_time)
    candidates = (
        readings.withColumn("_expires", col(reading_time) + lit(tolerance))
        .withColumn("_reading_slice", explode(buckets))
        .withColumn("_superseded", lead(reading_time).over(bucket_window))
        .filter(
            isnull("_superseded")
            | (period_number("_superseded", bucket_width) >= col("_reading_slice"))
        )
    )
    join_condition = (
        period_number(event_time, bucket_width) == col("_reading_slice")
    ) & expr(
        f"{event_time} BETWEEN {reading_time} AND _expires AND (_superseded IS NULL OR {event_time} < _superseded)"
    )
    if readings.count() * (tolerance // bucket_width + 2) <= broadcast_rows:
        candidates = broadcast(candidates)
    else:
        salts = explode(sequence(lit(0), lit(_SALTS_PER_SLICE - 1)))
        candidates = candidates.withColumn("_share", salts).hint("merge")
        join_condition &= pmod(F.hash(*events.columns), lit(_SALTS_PER_SLICE)) == col(
            "_share"
        )
    return events.join(candidates, join_condition, "left").drop(
        "_expires", "_reading_slice", "_superseded", "_share"
    )


def forward_fill_daily(
    df: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
    output_column: str,
    until: Column,
) -> DataFrame:
    """Forward-fill each row daily from ``date_column`` to the day before the key's next row, capped at ``until``.

    Dates go in ``output_column``. A key may have at most one row per day, which bounds the window partition size.
    """
    next_date = lead(date_column).over(
        Window.partitionBy(*key_columns).orderBy(date_column)
    )
    intervals = df.withColumn("_last_day", least(date_sub(next_date, 1), until))
    dates = expr(
        f"explode(if({date_column} <= _last_day, sequence({date_column}, _last_day), NULL))"
    )
    return intervals.withColumn(output_column, dates).drop("_last_day")
