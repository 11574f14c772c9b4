"""SCD Type 2 operators. Each row is a version of a key, valid from ``valid_from`` up to but excluding ``valid_to``."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, least, lit, when

from marketlens.functions.times import timestamp_ntz_literal
from marketlens.operators.merge import join_null_safe
from marketlens.operators.sequences import (
    VERSION_SLICE_WIDTH,
    collapse_runs,
    with_neighbours,
)
from marketlens.operators.top import first_per_group, desc_nulls_first


def apply_scd2_changes(
    versions: DataFrame,
    incoming: DataFrame,
    key: str,
    tracked: Sequence[str],
    run_at: datetime,
    version_starts: DataFrame | None = None,
) -> DataFrame:
    """Merge ``incoming``, a snapshot of the current state with one row per key, into ``versions``.

    Open versions whose tracked values have changed are closed at ``run_at``, and keys left without an open version get
    a new one. Null keys, keys missing from ``incoming`` and keys with a version starting at or after ``run_at`` are
    skipped, so the merge is idempotent. ``versions`` may contain only the open versions, provided ``version_starts``
    includes the ``valid_from`` of each key's latest version.
    """
    run_ts = timestamp_ntz_literal(run_at)
    already_applied = (versions if version_starts is None else version_starts).filter(
        col("valid_from") >= run_ts
    )
    incoming = incoming.filter(isnotnull(key)).join(
        already_applied.select(key).distinct(), key, "left_anti"
    )

    can_close = f"valid_to IS NULL AND {key} IS NOT NULL"
    tracked_struct = f"struct({', '.join(tracked)})"
    open_versions = versions.filter(can_close)
    updated_versions = (
        open_versions.join(
            incoming.selectExpr(key, f"{tracked_struct} AS _present"), key, "left"
        )
        .withColumn(
            "valid_to",
            when(
                expr(f"_present IS NOT NULL AND NOT _present <=> {tracked_struct}"),
                run_ts,
            ),
        )
        .drop("_present")
    )
    new_versions = join_null_safe(
        incoming, open_versions.select(key, *tracked), [key, *tracked], "left_anti"
    ).withColumns({"valid_from": run_ts, "valid_to": lit(None)})
    unchanged_versions = versions.filter(f"NOT ({can_close})")
    return unchanged_versions.unionByName(updated_versions).unionByName(
        new_versions.selectExpr(*versions.columns)
    )


def with_adjacent_versions(
    versions: DataFrame,
    key: str,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply ``with_neighbours`` to each key's versions, whether or not their validity intervals are contiguous."""
    return with_neighbours(
        versions, key, "valid_from", previous, following, VERSION_SLICE_WIDTH
    )


def repair_versions(versions: DataFrame, key: str) -> DataFrame:
    """End each version at the next one's start if it is open (``repair`` = 'closed') or overlaps it ('shortened').

    Gaps are preserved, and a key's latest version is never closed or reopened.
    """
    with_next = with_adjacent_versions(versions, key, following={"_next": "valid_from"})
    repair = "CASE WHEN valid_to IS NULL AND _next IS NOT NULL THEN 'closed' WHEN valid_to > _next THEN 'shortened' END"
    return with_next.withColumns(
        {"valid_to": least("valid_to", "_next"), "repair": expr(repair)}
    ).drop("_next")


def build_versions_from_observations(
    observations: DataFrame, key: str, time_col: str, tracked: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history in one pass, as if each observation had been merged in turn.

    Each version also includes ``previous``, a struct of the preceding version's tracked values.
    """
    runs = collapse_runs(observations, key, time_col, tracked)
    return runs.withColumn("valid_from", col(time_col)).withColumnRenamed(
        "ended_at", "valid_to"
    )


def join_version_at_midnight(
    daily_df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join ``columns`` from the version valid at the start of ``date_col``, using the latest if versions overlap.

    Joining on the key alone would fan each date out to all of the key's versions. Instead, each version is exploded to
    one row per midnight it covers within the requested date range, then joined on key and date. Most versions of a
    frequently updated key cover no midnight and are filtered out before the first shuffle.
    """
    date_just_before = "to_date({} - INTERVAL 1 MICROSECOND)".format
    midnight_versions = versions.withColumns(
        {
            "_from": expr(f"{date_just_before('valid_from')} + 1"),
            "_to": expr(date_just_before("valid_to")),
        }
    ).filter("_to IS NULL OR _from <= _to")
    latest_first = desc_nulls_first("valid_from")
    date_ranges = daily_df.groupBy(key).agg(
        F.min(date_col).alias("_first_asked"), F.max(date_col).alias("_last_asked")
    )
    daily_versions = (
        first_per_group(midnight_versions, [key, "_from", "_to"], latest_first)
        .join(date_ranges, key)
        .withColumns(
            {
                "_from": greatest("_from", "_first_asked"),
                "_to": least("_to", "_last_asked"),
            }
        )
        .withColumn(
            date_col, expr("explode(if(_from <= _to, sequence(_from, _to), NULL))")
        )
    )
    effective_versions = first_per_group(
        daily_versions, [key, date_col], latest_first
    ).select(key, date_col, *columns)
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could wrongly choose a broadcast.
    return daily_df.join(effective_versions.hint("merge"), [key, date_col], "left")
