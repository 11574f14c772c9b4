"""Build the stored marts, either incrementally or as a full refresh.

Functions that return a ``Change`` do not publish it, so that several marts can be published atomically.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, to_date, xxhash64

from marketlens.models import history, performance, staging
from marketlens.models.views import Views, publish_views
from marketlens.operators.merge import MAX_BROADCAST_IDS
from marketlens.plans.latest_rows import (
    read_latest_row_candidates,
    remember_latest_rows,
)
from marketlens.plans.rank_marts import update_rank_changes
from marketlens.sources.warehouse import Change, Warehouse
from marketlens.tables import (
    DAILY_PERFORMANCE,
    GLOBAL_LOG,
    HISTORY_MART,
    MARKET_LOG,
    MARTS,
    PERFORMANCE_MART,
    PRICE_HISTORY,
    RANK_SNAPSHOT,
    RAW_TABLES,
)


def name_tables(warehouse: Warehouse) -> None:
    """Register the current state of the raw tables, snapshot and marts as temporary views."""
    for table in (*RAW_TABLES, RANK_SNAPSHOT, *MARTS):
        if warehouse.has(table):
            warehouse.read(table).createOrReplaceTempView(table.name)
        else:
            warehouse.spark.catalog.dropTempView(table.name)


def publish_warehouse_views(warehouse: Warehouse) -> Views:
    """Publish the five views over the current state of the raw tables."""
    return publish_views(
        read_latest_row_candidates(warehouse),
        warehouse.read(GLOBAL_LOG),
        warehouse.read(PRICE_HISTORY),
    )


def build_models(warehouse: Warehouse, full_refresh: bool = False) -> Views:
    """Run only the transform step: publish the five views over the stored tables and build the three marts."""
    remember_latest_rows(warehouse)
    views = publish_warehouse_views(warehouse)
    build_marts(warehouse, views, full_refresh)
    return views


def build_marts(warehouse: Warehouse, views: Views, full_refresh: bool = False) -> None:
    """Rebuild the performance mart and update the other two incrementally, or rebuild all three on ``full_refresh``."""
    update_history = rebuild_price_history if full_refresh else extend_price_history
    warehouse.publish(
        rebuild_performance(warehouse, views.analysis, views.totals),
        update_history(warehouse, views.metrics, views.coins),
        *update_rank_changes(warehouse, full_refresh),
    )


def rebuild_performance(
    warehouse: Warehouse, analysis: DataFrame, totals: DataFrame
) -> Change:
    """Replace the performance mart."""
    return warehouse.open(PERFORMANCE_MART).replace(
        performance.build_coin_performance(analysis, totals)
    )


def rebuild_price_history(
    warehouse: Warehouse, metrics: DataFrame, coins: DataFrame
) -> Change:
    """Replace the price-history mart."""
    return warehouse.open(HISTORY_MART).replace(
        history.build_price_history(metrics, coins)
    )


def extend_price_history(
    warehouse: Warehouse, metrics: DataFrame, coins: DataFrame
) -> Change | None:
    """Append dates after the mart's high watermark, or all dates if it is empty. These new keys need no upsert.

    Existing rows are never updated: they keep their ranks and flags, and corrections or a new coin's earlier history
    are not applied. A new row's distance from the high is computed over new rows only. See ``repair_price_history``.
    """
    mart = warehouse.open(HISTORY_MART)
    watermark = (
        mart.newest_period().read().agg(F.max("price_date")).first()[0]
        if mart.entries
        else None
    )
    if watermark is None:
        return rebuild_price_history(warehouse, metrics, coins)
    is_new = col("price_date") > watermark
    coin_hash = xxhash64("coin_id")
    # Finding coins with new dates does not require computing the metrics, and most runs find none.
    updated_coins = metrics.filter(is_new).select(coin_hash).distinct()
    coin_count = updated_coins.count()
    if coin_count == 0:
        return None
    if coin_count <= MAX_BROADCAST_IDS:
        # Spark pushes this filter below the windows, so other coins are not shuffled. Hashing lets null ids match too.
        metrics = metrics.filter(coin_hash.isin(broadcast(updated_coins)))
    return mart.append(history.build_price_history(metrics.filter(is_new), coins))


def repair_price_history(
    warehouse: Warehouse, coins: DataFrame, affected: DataFrame
) -> Change:
    """Rebuild all mart rows for each ``coin_id`` in ``affected``. This can insert, update and delete rows.

    Only the buckets containing those coins are read and rewritten.
    """
    affected_ids = affected.select("coin_id").distinct()
    buckets = {
        row[0]
        for row in affected.select(HISTORY_MART.bucket(warehouse.buckets))
        .distinct()
        .collect()
    }
    mart, raw = (
        warehouse.open(table).in_buckets(buckets)
        for table in (HISTORY_MART, PRICE_HISTORY)
    )
    prices = staging.clean_price_history(raw.read()).join(
        affected_ids, "coin_id", "left_semi"
    )
    rebuilt = history.build_price_history(history.rolling_metrics(prices), coins)
    return mart.replace(
        mart.read().join(affected_ids, "coin_id", "left_anti").unionByName(rebuilt)
    )


def backfill_daily_performance(
    warehouse: Warehouse, start_date: date | None = None, end_date: date | None = None
) -> None:
    """Backfill end-of-day performance, overwriting only the given date range. Defaults to the market log's range."""
    market_log = warehouse.read(MARKET_LOG)
    if start_date is None or end_date is None:
        log_range = market_log.agg(
            to_date(F.min("extracted_at")), to_date(F.max("extracted_at"))
        ).first()
        start_date = start_date or log_range[0]
        end_date = end_date or log_range[1]
    if start_date is None or end_date is None:
        warehouse.create(DAILY_PERFORMANCE)
        return
    target_partitions = warehouse.open(DAILY_PERFORMANCE).within(
        start_date.isoformat(), end_date.isoformat()
    )
    performance_df = performance.daily_performance(
        market_log, warehouse.read(GLOBAL_LOG), start_date, end_date
    )
    warehouse.publish(target_partitions.replace(performance_df))
