"""Run each stream over all available input files, writing to a temporary warehouse, and return the result."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.workspace import create_workspace
from marketlens.sources import feeds
from marketlens.sources.folder import stream_table
from marketlens.streaming import change_capture, ingest, live_tables, poll_health
from marketlens.tables import (
    GLOBAL_LOG,
    MARKET_LOG,
    PRICE_HISTORY,
    PRICE_RECORDS,
    RANK_CHANGE_MART,
    Table,
)


def _ingest(
    spark: SparkSession, data_dir: str, feed: feeds.Feed, *existing_tables: Table
) -> DataFrame:
    warehouse = create_workspace(spark, data_dir, *existing_tables)
    ingest.ingest_feed(
        warehouse, stream_table(spark, data_dir, feed.landing), feed
    ).awaitTermination()
    return warehouse.open(feed.target).read()


def stream_markets_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of markets responses and return the market log."""
    return _ingest(spark, data_dir, feeds.MARKETS)


def stream_global_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of global market responses and return the global log."""
    return _ingest(spark, data_dir, feeds.GLOBAL)


def stream_chart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of chart responses and return the price history. Arrival order does not affect the result."""
    return _ingest(spark, data_dir, feeds.CHART, PRICE_HISTORY)


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of daily records and return the price history."""
    warehouse = create_workspace(spark, data_dir, PRICE_HISTORY)
    ingest.upsert_prices(
        warehouse, stream_table(spark, data_dir, PRICE_RECORDS)
    ).awaitTermination()
    return warehouse.read(PRICE_HISTORY)


def stream_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming change data capture on the market log and return the rank-change mart."""
    warehouse = create_workspace(spark, data_dir)
    change_capture.capture_rank_changes(
        warehouse, stream_table(spark, data_dir, MARKET_LOG)
    ).awaitTermination()
    return warehouse.open(RANK_CHANGE_MART).read()


def stream_latest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest price, market cap and rank."""
    warehouse = create_workspace(spark, data_dir)
    live_tables.track_latest_markets(
        warehouse, stream_table(spark, data_dir, MARKET_LOG)
    ).awaitTermination()
    return warehouse.open(live_tables.LIVE_MARKETS).read().drop("last_updated_at")


def stream_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated source quotes."""
    warehouse = create_workspace(spark, data_dir)
    live_tables.emit_distinct_quotes(
        warehouse, stream_table(spark, data_dir, MARKET_LOG)
    ).awaitTermination()
    return warehouse.open(live_tables.DISTINCT_QUOTES).read()


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly OHLC candles for each coin."""
    warehouse = create_workspace(spark, data_dir)
    live_tables.maintain_hourly_candles(
        warehouse, stream_table(spark, data_dir, MARKET_LOG)
    ).awaitTermination()
    return (
        warehouse.open(live_tables.HOURLY_CANDLES).read().drop("opened_at", "closed_at")
    )


def stream_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's market share per poll, computed from the market and global log streams."""
    warehouse = create_workspace(spark, data_dir)
    log_streams = (
        stream_table(spark, data_dir, table) for table in (MARKET_LOG, GLOBAL_LOG)
    )
    live_tables.maintain_dominance(warehouse, *log_streams).awaitTermination()
    return live_tables.read_dominance(warehouse)


def stream_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null test results for every poll."""
    warehouse = create_workspace(spark, data_dir)
    poll_health.watch_polls(
        warehouse, stream_table(spark, data_dir, MARKET_LOG)
    ).awaitTermination()
    return warehouse.open(poll_health.POLL_HEALTH).read()
