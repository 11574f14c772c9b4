"""Entry points for running each batch job against a directory of tables.

The input directory is never modified: each job runs in a temporary warehouse initialized from the input tables, and
its results are read back from that warehouse.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from marketlens.functions.json_values import allow_duplicate_json_keys
from marketlens.models import history, performance, staging
from marketlens.models.views import ALL_VIEWS
from marketlens.plans import (
    access,
    loads,
    maintenance,
    marts,
    rank_marts,
    snapshots,
    summaries,
)
from marketlens.plans.refresh import refresh
from marketlens.plans.workspace import create_workspace
from marketlens.session import cached, spread
from marketlens.sources import feeds
from marketlens.sources.folder import read_table
from marketlens.sources.warehouse import Warehouse
from marketlens.tables import (
    COMPACT_MARKET_LOG,
    DAILY_PERFORMANCE,
    GLOBAL_LOG,
    HISTORY_MART,
    MARKET_LOG,
    MARTS,
    PERFORMANCE_MART,
    PRICE_HISTORY,
    PRICE_RECORDS,
    RANK_CHANGE_MART,
    RANK_SNAPSHOT,
    RAW_TABLES,
)

# A fixed default run time keeps these jobs reproducible.
DEFAULT_RUN_TIME = datetime(2024, 4, 15)
DEFAULT_RUN_TIMES = (
    datetime(2024, 4, 13, 23),
    datetime(2024, 4, 14, 1),
    datetime(2024, 4, 14, 23, 30),
    DEFAULT_RUN_TIME,
)

# Each coin's current state, latest daily metrics, last nonzero rank change (marts) and first tracked time (snapshot).
FACT_SHEET_SQL = """
SELECT coin_id, coin_name, price_usd, market_cap_rank, coin_market_dominance_pct,
       newest_day.*, last_move.*, first_tracked_at
FROM fct_coin_performance
LEFT JOIN (
    SELECT coin_id, max(struct(price_date, price_7d_avg, volatility_7d)) AS newest_day
    FROM fct_coin_price_history GROUP BY coin_id
) USING (coin_id)
LEFT JOIN (
    SELECT coin_id, max(struct(changed_at, previous_rank, current_rank)) AS last_move
    FROM fct_coin_rank_changes WHERE positions_moved > 0 GROUP BY coin_id
) USING (coin_id)
LEFT JOIN (SELECT coin_id, min(valid_from) AS first_tracked_at FROM coin_rank_snapshot GROUP BY coin_id) USING (coin_id)
WHERE coin_id IS NOT NULL
"""


def scheduled_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the refresh pipeline and return the row, coin and failed check counts for each stored table."""
    warehouse = create_workspace(spark, data_dir, *RAW_TABLES, RANK_SNAPSHOT)
    suite_result = refresh(spark, warehouse.root, data_dir, run_at)
    sizes = summaries.table_sizes(
        {
            table.name: warehouse.read(table)
            for table in (*RAW_TABLES, RANK_SNAPSHOT, *MARTS)
        }
    )
    failed_tables = lit([result.table_name for result in suite_result.failed]).cast(
        "array<string>"
    )
    failed_checks = size(
        F.filter(failed_tables, lambda name: name == col("table_name"))
    )
    return sizes.withColumn("failed_checks", failed_checks.cast("bigint"))


def first_run_bootstrap(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Bootstrap an empty warehouse from landed responses only and return its performance mart."""
    warehouse = create_workspace(spark, data_dir)
    refresh(spark, warehouse.root, data_dir, run_at)
    return warehouse.read(PERFORMANCE_MART)


def resume_stopped_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Exercise restart recovery: stop a refresh twice, resume it to completion, and return row counts per coin."""
    warehouse = create_workspace(spark, data_dir, *RAW_TABLES, RANK_SNAPSHOT)
    for stop_after in ("load_markets", "snapshot", None):
        refresh(spark, warehouse.root, data_dir, run_at, stop_after)
    tables_by_column = {
        "log_rows": MARKET_LOG,
        "history_rows": PRICE_HISTORY,
        "snapshot_rows": RANK_SNAPSHOT,
        "change_rows": RANK_CHANGE_MART,
    }
    return summaries.count_rows_per_coin(
        {column: warehouse.read(table) for column, table in tables_by_column.items()}
    )


def successive_refreshes(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Run a refresh at each of ``run_times`` and return a summary per coin.

    Each run loads the responses fetched by its run time, except the last, which loads all remaining responses.
    """
    warehouse = create_workspace(spark, data_dir, *RAW_TABLES, RANK_SNAPSHOT)
    for run_at, fetched_by in zip(run_times, [*run_times[:-1], None]):
        refresh(spark, warehouse.root, data_dir, run_at, fetched_by=fetched_by)
    return summaries.summarize_coin_state(
        *map(
            warehouse.read, (MARKET_LOG, RANK_SNAPSHOT, RANK_CHANGE_MART, HISTORY_MART)
        )
    )


def query_warehouse_by_name(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the refresh pipeline, then query the warehouse tables by name to build a fact sheet for each coin."""
    warehouse_dir = create_workspace(spark, data_dir, *RAW_TABLES, RANK_SNAPSHOT).root
    refresh(spark, warehouse_dir, data_dir, run_at)
    return access.run_sql(spark, warehouse_dir, FACT_SHEET_SQL)


def plan_history_requests(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the markets feed, then report each logged coin's missing history and whether the run requests it."""
    warehouse = create_workspace(spark, data_dir, MARKET_LOG, PRICE_HISTORY)
    loads.load_feed(
        warehouse, feeds.MARKETS, read_table(spark, data_dir, feeds.MARKETS.landing)
    )
    return access.analyse(spark, warehouse.root, access.HISTORY_REQUESTS, run_at)


def _run_feed_load(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    warehouse = create_workspace(spark, data_dir, feed.target)
    loads.load_feed(warehouse, feed, read_table(spark, data_dir, feed.landing))
    return warehouse.read(feed.target)


def load_markets_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed markets responses and return the updated market log."""
    return _run_feed_load(spark, data_dir, feeds.MARKETS)


def load_global_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed global market responses and return the updated global log."""
    return _run_feed_load(spark, data_dir, feeds.GLOBAL)


def load_chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed chart responses and return the updated price history."""
    return _run_feed_load(spark, data_dir, feeds.CHART)


def flatten_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid chart responses to one row per price point, with the matching market cap and volume."""
    allow_duplicate_json_keys(spark)
    validated = feeds.validate(
        feeds.CHART, spread(read_table(spark, data_dir, feeds.CHART.landing))
    )
    return feeds.chart_points(validated).drop("extracted_at")


def upsert_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending daily records and return the updated price history."""
    warehouse = create_workspace(spark, data_dir, PRICE_HISTORY)
    loads.upsert_price_records(warehouse, read_table(spark, data_dir, PRICE_RECORDS))
    return warehouse.read(PRICE_HISTORY)


def purge_expired_rows(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Enforce retention on both logs and return the retained and deleted row counts per day."""
    warehouse = create_workspace(spark, data_dir, *maintenance.EXPIRING_LOGS)
    logs_before = {log.name: warehouse.read(log) for log in maintenance.EXPIRING_LOGS}
    maintenance.purge_expired_rows(warehouse, run_at)
    return summaries.purge_report(
        logs_before,
        {log.name: warehouse.read(log) for log in maintenance.EXPIRING_LOGS},
    )


def compact_market_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market log compacted by day, with source quotes deduplicated."""
    warehouse = create_workspace(spark, data_dir, MARKET_LOG)
    maintenance.compact_market_log(warehouse)
    return warehouse.read(COMPACT_MARKET_LOG)


def snapshot_coin_ranks(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Apply each coin's latest market log row to the SCD Type 2 snapshot and return the updated snapshot."""
    warehouse = create_workspace(spark, data_dir, RANK_SNAPSHOT)
    with cached(
        staging.latest_markets(
            read_table(spark, data_dir, MARKET_LOG), snapshots.INCOMING_COLUMNS
        )
    ) as coins:
        snapshots.advance_snapshot(warehouse, coins, run_at)
    return warehouse.read(RANK_SNAPSHOT)


def backfill_rank_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rebuilt from the market log, as if change capture had run at every load."""
    warehouse = create_workspace(spark, data_dir, MARKET_LOG)
    snapshots.rebuild_snapshot(warehouse)
    return warehouse.read(RANK_SNAPSHOT)


def repair_rank_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unclosed or overlapping snapshot versions, keep the mart in sync, and return the valid versions."""
    warehouse = create_workspace(spark, data_dir, RANK_SNAPSHOT)
    warehouse.publish(
        rank_marts.rebuild_rank_changes(warehouse, warehouse.read(RANK_SNAPSHOT))
    )
    return snapshots.repair_snapshot(warehouse)


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five views and write the three marts without loading new data, and return each model's size."""
    warehouse = create_workspace(spark, data_dir, *RAW_TABLES, RANK_SNAPSHOT)
    marts.build_models(warehouse)
    views = {view.name: spark.table(view.name) for view in ALL_VIEWS}
    sizes = summaries.table_sizes(
        views | {mart.name: warehouse.read(mart) for mart in MARTS}
    )
    materialization = when(col("table_name").isin(*views), "view").otherwise("table")
    models = sizes.withColumn("materialized", materialization)
    return models.selectExpr(
        "table_name AS model_name", "materialized", "row_count", "coin_count"
    )


def build_coin_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the performance mart: each coin's current state, ratios and market share."""
    warehouse = create_workspace(spark, data_dir, MARKET_LOG, GLOBAL_LOG)
    analysis = performance.price_analysis(
        staging.latest_markets(warehouse.read(MARKET_LOG))
    )
    warehouse.publish(
        marts.rebuild_performance(
            warehouse, analysis, staging.latest_global(warehouse.read(GLOBAL_LOG))
        )
    )
    return warehouse.read(PERFORMANCE_MART)


def _read_rolling_metrics(warehouse: Warehouse) -> DataFrame:
    return history.rolling_metrics(
        staging.clean_price_history(warehouse.read(PRICE_HISTORY))
    )


def _read_coin_details(warehouse: Warehouse) -> DataFrame:
    return staging.latest_markets(
        warehouse.read(MARKET_LOG), history.COIN_DETAIL_COLUMNS
    )


def build_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-history mart after a full build."""
    warehouse = create_workspace(spark, data_dir, PRICE_HISTORY, MARKET_LOG)
    warehouse.publish(
        marts.rebuild_price_history(
            warehouse, _read_rolling_metrics(warehouse), _read_coin_details(warehouse)
        )
    )
    return warehouse.read(HISTORY_MART)


def merge_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-history mart after a full build, an upsert of pending records and one incremental run."""
    warehouse = create_workspace(spark, data_dir, PRICE_HISTORY, MARKET_LOG)
    with cached(_read_coin_details(warehouse)) as coins:
        warehouse.publish(
            marts.rebuild_price_history(
                warehouse, _read_rolling_metrics(warehouse), coins
            )
        )
        loads.upsert_price_records(
            warehouse, read_table(spark, data_dir, PRICE_RECORDS)
        )
        warehouse.publish(
            marts.extend_price_history(
                warehouse, _read_rolling_metrics(warehouse), coins
            )
        )
    return warehouse.read(HISTORY_MART)


def repair_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-history mart after a full build, an upsert of pending records and a repair of affected coins."""
    warehouse = create_workspace(spark, data_dir, PRICE_HISTORY, MARKET_LOG)
    records = read_table(spark, data_dir, PRICE_RECORDS)
    with cached(_read_coin_details(warehouse)) as coins:
        warehouse.publish(
            marts.rebuild_price_history(
                warehouse, _read_rolling_metrics(warehouse), coins
            )
        )
        loads.upsert_price_records(warehouse, records)
        warehouse.publish(
            marts.repair_price_history(warehouse, coins, affected=records)
        )
    return warehouse.read(HISTORY_MART)


def build_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank-change mart after a full build from the snapshot versions."""
    warehouse = create_workspace(spark, data_dir)
    warehouse.publish(
        rank_marts.rebuild_rank_changes(
            warehouse, read_table(spark, data_dir, RANK_SNAPSHOT)
        )
    )
    return warehouse.read(RANK_CHANGE_MART)


def backfill_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return each coin's end-of-day state and market share for every logged day."""
    warehouse = create_workspace(spark, data_dir, MARKET_LOG, GLOBAL_LOG)
    marts.backfill_daily_performance(warehouse)
    return warehouse.read(DAILY_PERFORMANCE)
