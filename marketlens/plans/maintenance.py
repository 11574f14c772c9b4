"""Table maintenance: retention, compaction and quarantine of invalid rows."""

from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from marketlens.functions.times import as_utc, timestamp_ntz_literal
from marketlens.models.performance import RETENTION_DAYS
from marketlens.operators.top import max_struct
from marketlens.quality.rules import with_rule_violations
from marketlens.sources.feeds import FEEDS
from marketlens.sources.warehouse import (
    Change,
    ConcurrentModificationError,
    Stored,
    Warehouse,
)
from marketlens.tables import (
    BAD_QUOTES,
    CLEAN_QUOTES,
    COMPACT_MARKET_LOG,
    GLOBAL_LOG,
    HISTORY_MART,
    LATEST_LOGGED_ROWS,
    MARKET_LOG,
    RANK_CHANGE_MART,
    RANK_SNAPSHOT,
    REJECTED_RESPONSES,
    Table,
)

MAX_FOLDERS = 16

EXPIRING_LOGS = (MARKET_LOG, GLOBAL_LOG)
APPENDED_TABLES = (
    *EXPIRING_LOGS,
    RANK_SNAPSHOT,
    HISTORY_MART,
    RANK_CHANGE_MART,
    REJECTED_RESPONSES,
    *(feed.seen for feed in FEEDS),
)


def purge_expired_rows(
    warehouse: Warehouse, run_at: datetime, retention_days: int = RETENTION_DAYS
) -> None:
    """Delete rows loaded more than ``retention_days`` before ``run_at`` from both logs.

    Fully expired partitions are dropped without being read; only the partition spanning the cutoff is rewritten. There
    is no shuffle, so each input split of an adopted log writes one file for each retained day it contains.
    """
    cutoff = as_utc(run_at) - timedelta(days=retention_days)
    changes = [
        _purge_expired_rows(warehouse.open(log), cutoff)
        for log in (*EXPIRING_LOGS, LATEST_LOGGED_ROWS)
    ]
    warehouse.publish(*(change for change in changes if change.replaces))


def _purge_expired_rows(log: Stored, cutoff: datetime) -> Change:
    expiring_partitions = log.within(
        last=log.table.period_at(cutoff - timedelta(microseconds=1))
    )
    boundary_partition = expiring_partitions.within(first=log.table.period_at(cutoff))
    is_retained = isnull("extracted_at") | (
        col("extracted_at") >= timestamp_ntz_literal(cutoff)
    )
    return expiring_partitions.retain(boundary_partition.read().filter(is_retained))


def distinct_quotes(market_log: DataFrame) -> DataFrame:
    """Deduplicate source quotes, keeping the earliest-loaded row and recording the row count in ``copies``.

    A quote is identified by id and quote time. Ties on load time go to the greatest row by the remaining columns. Rows
    with a null id or quote time are merged only with exact duplicates. Existing ``copies`` counts are summed.
    """
    value_cols = [
        column
        for column in MARKET_LOG.columns
        if column not in ("id", "last_updated", "extracted_at")
    ]
    row_expr = f"struct(extracted_at, {', '.join(value_cols)})"
    copies_expr = "copies" if "copies" in market_log.columns else "1"
    return (
        market_log.withColumn(
            "earliness", expr("TIMESTAMP_NTZ '1970-01-01' - extracted_at")
        )
        .groupBy(
            "id",
            "last_updated",
            expr(
                f"if(id IS NULL OR last_updated IS NULL, {row_expr}, NULL) AS whole_row"
            ),
        )
        .agg(
            max_struct(["earliness", "extracted_at", *value_cols]).alias("kept"),
            expr(f"sum({copies_expr}) AS copies"),
        )
        .select("id", "last_updated", "kept.*", "copies")
        .selectExpr(*COMPACT_MARKET_LOG.columns)
    )


def compact_market_log(warehouse: Warehouse) -> None:
    """Rebuild the compact log with one folder per load date. The market log itself is not modified."""
    warehouse.publish(
        warehouse.open(COMPACT_MARKET_LOG).replace(
            distinct_quotes(warehouse.read(MARKET_LOG))
        )
    )


def quarantine_invalid_quotes(warehouse: Warehouse) -> None:
    """Split the market log into a clean table and a quarantine table that lists each row's rule violations."""
    validated = with_rule_violations(warehouse.read(MARKET_LOG))
    warehouse.publish(
        warehouse.open(CLEAN_QUOTES).replace(validated.filter("reasons = ''")),
        warehouse.open(BAD_QUOTES).replace(validated.filter("reasons <> ''")),
    )


def compact_small_folders(
    warehouse: Warehouse, *tables: Table, max_folders: int | None = None
) -> None:
    """Compact the small folders left by appends in partitions with more than ``max_folders``. The data is unchanged.

    Compaction is tiered: folders are only merged with others that have been compacted the same number of times. Both
    the folder count and the write amplification therefore grow logarithmically with the number of appends.
    """
    changes = []
    for stored_table in map(warehouse.open, tables):
        folder_groups = defaultdict(set)
        for name, entry in stored_table.entries.items():
            folder_groups[entry.merges, entry.partition].add(name)
        candidates_by_tier = defaultdict(set)
        for (tier, _), names in folder_groups.items():
            if len(names) > (max_folders or MAX_FOLDERS):
                candidates_by_tier[tier] |= names
        for tier, names in candidates_by_tier.items():
            to_compact = stored_table.among(names)
            changes.append(
                to_compact.rewrite(to_compact.read().hint("rebalance"), tier + 1)
            )
    # A conflict means a concurrent job has already compacted or replaced the same folders.
    with suppress(ConcurrentModificationError):
        warehouse.publish(*changes)
