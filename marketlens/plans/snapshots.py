"""Capture rank, price and market cap changes in the stored SCD Type 2 snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame

from marketlens.models import ranks
from marketlens.operators.versions import apply_scd2_changes, repair_versions
from marketlens.plans.rank_marts import read_latest_version_starts, rebuild_rank_changes
from marketlens.session import materialize
from marketlens.sources.warehouse import Change, Warehouse
from marketlens.tables import (
    BAD_VERSIONS,
    MARKET_LOG,
    MERGED_VERSIONS,
    OPEN_PARTITION,
    RANK_SNAPSHOT,
)

INCOMING_COLUMNS = ["coin_id", *ranks.RECORDED_COLUMNS, "extracted_at"]

# Overwriting the whole snapshot invalidates the merge state saved for the previous one.
_RESET_MERGE_STATE = {MERGED_VERSIONS.name: None}


def advance_snapshot(warehouse: Warehouse, coins: DataFrame, run_at: datetime) -> None:
    """Apply one run's SCD Type 2 changes to the snapshot. ``coins`` holds each coin's latest row and is read twice.

    Only the open versions are read and rewritten. Versions are timestamped with ``run_at``, not their load time.
    """
    open_partition = warehouse.open(RANK_SNAPSHOT).within(first=OPEN_PARTITION)
    incoming = coins.select(*INCOMING_COLUMNS)
    updated = apply_scd2_changes(
        open_partition.read(),
        incoming,
        "coin_id",
        ranks.TRACKED_COLUMNS,
        run_at,
        read_latest_version_starts(warehouse),
    )
    warehouse.publish(open_partition.replace(updated))


def rebuild_snapshot(warehouse: Warehouse) -> None:
    """Rebuild the snapshot from the market log, as if change capture had run at every load."""
    rebuilt = ranks.build_versions_from_log(warehouse.read(MARKET_LOG))
    warehouse.publish(
        warehouse.open(RANK_SNAPSHOT).replace(rebuilt), progress=_RESET_MERGE_STATE
    )


def repair_snapshot(warehouse: Warehouse) -> DataFrame:
    """Repair unclosed or overlapping versions and return all retained versions with a ``repair`` column.

    Versions with a null key or an empty validity period are quarantined in ``bad_versions`` with a reason. The
    rank-change mart is rebuilt, and the three tables are published together. The repair is idempotent.
    """
    snapshot = warehouse.open(RANK_SNAPSHOT)
    reason_sql = "CASE WHEN coin_id IS NULL THEN 'null_key' WHEN valid_to <= valid_from THEN 'empty_period' END AS reason"
    validated = snapshot.read().selectExpr("*", reason_sql)
    repaired = materialize(
        repair_versions(validated.filter("reason IS NULL").drop("reason"), "coin_id")
    )
    quarantine_change = Change(BAD_VERSIONS, validated.filter("reason IS NOT NULL"))
    mart_change = rebuild_rank_changes(warehouse, repaired)
    warehouse.publish(
        snapshot.replace(repaired),
        quarantine_change,
        mart_change,
        progress=_RESET_MERGE_STATE,
    )
    return repaired
