"""Full and incremental builds of the rank-change mart. These functions prepare changes but do not publish them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from marketlens.models import ranks
from marketlens.operators.merge import join_null_safe
from marketlens.sources.warehouse import Change, Stored, Warehouse
from marketlens.tables import (
    MERGED_VERSIONS,
    OPEN_PARTITION,
    RANK_CHANGE_MART,
    RANK_SNAPSHOT,
    TIME,
)


def rebuild_rank_changes(warehouse: Warehouse, snapshot: DataFrame) -> Change:
    """Prepare a full overwrite of the rank-change mart."""
    return warehouse.open(RANK_CHANGE_MART).replace(ranks.build_rank_changes(snapshot))


def extend_rank_changes(warehouse: Warehouse, snapshot: DataFrame) -> Change:
    """Merge rank changes after the mart's high watermark and recompute its current rows. Rebuild it if it is empty.

    Accepts any snapshot and scans it in full. For the warehouse's own snapshot, see ``update_rank_changes``.
    """
    mart = warehouse.open(RANK_CHANGE_MART)
    watermark = (
        mart.read().selectExpr("CAST(max(changed_at) AS string)").first()[0]
        if mart.entries
        else None
    )
    if watermark is None:
        return rebuild_rank_changes(warehouse, snapshot)
    is_new = col("valid_from") > lit(watermark).cast(TIME)
    return _merge_version_changes(
        mart,
        snapshot.filter(is_new),
        _get_latest_versions(snapshot.filter(~is_new)),
        snapshot,
    )


def update_rank_changes(
    warehouse: Warehouse, full_refresh: bool = False
) -> list[Change]:
    """Sync the mart with the stored snapshot, reading only the versions written since the last sync.

    Each coin's latest version is saved with the mart as merge state. This distinguishes new versions from merged ones,
    even after a delayed run, and supplies their previous rank. If another job has written to the mart since the last
    sync, this falls back to a one-time full scan.
    """
    snapshot, mart, merge_state = map(
        warehouse.open, (RANK_SNAPSHOT, RANK_CHANGE_MART, MERGED_VERSIONS)
    )
    if (
        full_refresh
        or warehouse.progress(MERGED_VERSIONS.name) is None
        or mart.version > merge_state.version
    ):
        versions = snapshot.read()
        build_mart = rebuild_rank_changes if full_refresh else extend_rank_changes
        return [
            build_mart(warehouse, versions),
            merge_state.replace(_get_latest_versions(versions), covering=snapshot),
        ]

    unprocessed = snapshot.unread_by(MERGED_VERSIONS)
    if not unprocessed.entries:
        return []
    incoming = unprocessed.read()
    last_merged = merge_state.read()
    joined = join_null_safe(
        incoming,
        last_merged.selectExpr("coin_id", "valid_from AS merged_until"),
        ["coin_id"],
        "left",
    )
    new_versions = joined.filter(
        "merged_until IS NULL OR valid_from > merged_until"
    ).drop("merged_until")
    latest = _get_latest_versions(
        last_merged.unionByName(incoming.select(last_merged.columns))
    )
    return [
        _merge_version_changes(mart, new_versions, last_merged, incoming),
        merge_state.replace(latest, covering=snapshot),
    ]


def read_latest_version_starts(warehouse: Warehouse) -> DataFrame:
    """Return ``coin_id`` and ``valid_from`` rows that include each coin's latest version, skipping old closed ones."""
    version_starts = (
        warehouse.open(RANK_SNAPSHOT)
        .unread_by(MERGED_VERSIONS)
        .read()
        .select(*RANK_SNAPSHOT.key)
    )
    if warehouse.progress(MERGED_VERSIONS.name) is None:
        return version_starts
    return version_starts.union(
        warehouse.read(MERGED_VERSIONS).select(*RANK_SNAPSHOT.key)
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("coin_id").agg(
        expr("max(valid_from) AS valid_from"),
        expr("max_by(market_cap_rank, valid_from) AS market_cap_rank"),
    )


def _merge_version_changes(
    mart: Stored, new_versions: DataFrame, predecessors: DataFrame, versions: DataFrame
) -> Change:
    """Insert rank changes for ``new_versions`` and recompute the current mart rows that match ``versions``.

    Closed mart rows are not read.
    """
    combined = new_versions.withColumn("is_new", lit(True)).unionByName(
        predecessors, allowMissingColumns=True
    )
    inserts = ranks.with_previous_rank(combined).filter("is_new").drop("is_new")

    open_partition = mart.within(first=OPEN_PARTITION)
    existing = open_partition.read().withColumn("valid_from", col("changed_at"))
    join_keys = list(RANK_SNAPSHOT.key)
    updates = join_null_safe(
        versions, existing.select(*join_keys, "previous_rank"), join_keys, "inner"
    )
    unchanged = join_null_safe(
        existing, versions.select(join_keys), join_keys, "left_anti"
    ).drop("valid_from")
    return open_partition.replace(
        unchanged.unionByName(ranks.classify_rank_changes(inserts.unionByName(updates)))
    )
