"""Entry points for running checks and audits against a directory of tables. Any writes go to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.json_values import allow_duplicate_json_keys
from marketlens.operators.merge import union_all
from marketlens.plans import maintenance, marts
from marketlens.plans.workspace import create_workspace
from marketlens.quality import audits, drift
from marketlens.quality.suite import check_warehouse
from marketlens.session import spread
from marketlens.sources import feeds
from marketlens.sources.folder import read_table
from marketlens.sources.warehouse import Change
from marketlens.tables import (
    BAD_QUOTES,
    CHECK_RESULTS,
    MARKET_LOG,
    MARKET_PAYLOADS,
    PRICE_HISTORY,
    PRICE_RECORDS,
    RANK_SNAPSHOT,
    RAW_TABLES,
    REJECTED_RESPONSES,
)


def quality_suite(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the six tested models and return the 24 check results. Failures are logged, and raised if ``strict``."""
    warehouse = create_workspace(spark, data_dir, *RAW_TABLES, RANK_SNAPSHOT)
    suite_result = check_warehouse(warehouse, marts.build_models(warehouse))
    if strict:
        suite_result.raise_if_failed()
    return warehouse.read(CHECK_RESULTS)


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed responses that fail validation and return them with their rejection reasons."""
    allow_duplicate_json_keys(spark)
    warehouse = create_workspace(spark, data_dir)
    validated = (
        feeds.validate(feed, spread(read_table(spark, data_dir, feed.landing)))
        for feed in feeds.FEEDS
    )
    warehouse.publish(
        Change(REJECTED_RESPONSES, union_all(map(feeds.rejected, validated)))
    )
    return warehouse.read(REJECTED_RESPONSES).select(
        "feed", "response_id", "extracted_at", "http_status", "reason"
    )


def quarantine_bad_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the market log into valid and invalid rows, and return the invalid rows with the rules they violate."""
    warehouse = create_workspace(spark, data_dir, MARKET_LOG)
    maintenance.quarantine_invalid_quotes(warehouse)
    return warehouse.read(BAD_QUOTES).select(
        "id",
        "symbol",
        "current_price",
        "market_cap_rank",
        "last_updated",
        "extracted_at",
        "reasons",
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each JSON key appears in the markets feed and when it was first and last seen."""
    allow_duplicate_json_keys(spark)
    return drift.profile_payload_keys(
        spread(read_table(spark, data_dir, MARKET_PAYLOADS))
    )


def raw_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a not-null check on every column of the three raw tables."""
    return audits.count_nulls(
        {table.name: read_table(spark, data_dir, table) for table in RAW_TABLES}
    )


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market log duplicates by coin and extraction time, and flag those with conflicting values."""
    return audits.find_duplicate_observations(read_table(spark, data_dir, MARKET_LOG))


def orphan_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins in the price history or the snapshot that are missing from the market log."""
    tables = {
        PRICE_HISTORY.name: (read_table(spark, data_dir, PRICE_HISTORY), "price_date"),
        RANK_SNAPSHOT.name: (read_table(spark, data_dir, RANK_SNAPSHOT), "valid_from"),
    }
    return audits.find_orphan_coins(tables, read_table(spark, data_dir, MARKET_LOG))


def snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot integrity violations, such as unclosed versions, overlaps and gaps."""
    return audits.find_snapshot_violations(read_table(spark, data_dir, RANK_SNAPSHOT))


def quote_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's polling statistics and whether its latest row is fresh, stale or dropped."""
    return audits.quote_freshness(read_table(spark, data_dir, MARKET_LOG))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the chart feed's daily prices with the markets feed's prices for the same day."""
    return audits.reconcile_feeds(
        read_table(spark, data_dir, PRICE_HISTORY),
        read_table(spark, data_dir, MARKET_LOG),
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which daily prices an upsert of the pending records would insert, update or leave unchanged."""
    records = read_table(spark, data_dir, PRICE_RECORDS)
    return audits.preview_price_revisions(
        records, read_table(spark, data_dir, PRICE_HISTORY)
    )
