"""Materialize each coin's latest log row, so a run reads only new loads instead of the full 90-day log.

This is safe because only the retention purge deletes log rows, and it expires the materialized rows in the same step.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr, xxhash64

from marketlens.models import staging
from marketlens.operators.merge import MAX_BROADCAST_IDS
from marketlens.sources.warehouse import Warehouse
from marketlens.tables import LATEST_LOGGED_ROWS, MARKET_LOG


def read_latest_row_candidates(warehouse: Warehouse) -> DataFrame:
    """Read the materialized rows and all rows logged since, which together always include each coin's latest row."""
    if not warehouse.has(LATEST_LOGGED_ROWS):
        return warehouse.read(MARKET_LOG)
    return warehouse.read(LATEST_LOGGED_ROWS).union(
        warehouse.open(MARKET_LOG).unread_by(LATEST_LOGGED_ROWS).read()
    )


def remember_latest_rows(warehouse: Warehouse) -> None:
    """Merge new log rows into the latest-rows table. Folders that were only rewritten are not reprocessed."""
    log = warehouse.open(MARKET_LOG)
    unread = log.unread_by(LATEST_LOGGED_ROWS)
    if unread.entries:
        target = warehouse.open(LATEST_LOGGED_ROWS)
        candidates = (
            target.read().union(unread.read())
            if target.entries
            else _prune_to_latest_loads(unread.read())
        )
        latest_rows = staging.latest_markets(candidates).toDF(*MARKET_LOG.columns)
        warehouse.publish(target.replace(latest_rows, covering=log))


def _prune_to_latest_loads(log: DataFrame) -> DataFrame:
    """Prefilter a large log to a subset that includes all rows of each coin's latest load. Null timestamps sort last.

    The filter is built from two columns. Without it, every task sorts all its rows and shuffles a full row per coin.
    """
    if log.agg(approx_count_distinct("id")).first()[0] > MAX_BROADCAST_IDS:
        return log
    latest_loads = log.groupBy("id").agg(
        expr("if(any(extracted_at IS NULL), NULL, max(extracted_at)) AS extracted_at")
    )
    load_hash = xxhash64("id", "extracted_at")
    return log.filter(load_hash.isin(broadcast(latest_loads.select(load_hash))))
