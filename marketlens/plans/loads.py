"""Load landed responses and daily records into the raw tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketlens.functions.json_values import allow_duplicate_json_keys
from marketlens.session import cached, spread
from marketlens.sources import feeds
from marketlens.sources.feeds import Feed
from marketlens.sources.warehouse import Change, Stored, Warehouse
from marketlens.tables import PRICE_HISTORY, REJECTED_RESPONSES

logger = logging.getLogger(__name__)

# Deduplication order: for each coin and day, keep the row that sorts highest by these columns.
RECORD_RECENCY = ("extracted_at", "record_id")
POINT_RECENCY = ("extracted_at", "response_id", "position")


def _upsert_chart_points(warehouse: Warehouse, points: DataFrame) -> list[Change]:
    return [warehouse.open(PRICE_HISTORY).upsert(points, POINT_RECENCY)]


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    responses: DataFrame,
    merge_points: Callable[[Warehouse, DataFrame], list[Change]] = _upsert_chart_points,
) -> None:
    """Load unprocessed responses and quarantine those that fail validation, with a rejection reason.

    Market and global rows are appended to their logs. Chart points are passed to ``merge_points``, which by default
    upserts the latest point for each coin and day. The rows, rejects and processed response ids are published
    atomically, so each response is loaded in full and exactly once, even if a run is interrupted.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    ledger = warehouse.open(feed.seen)
    with cached(
        feeds.validate(feed, _filter_unprocessed_responses(spread(responses), ledger))
    ) as validated:
        response_count = validated.count()
        logger.info("Loading %d new %s responses.", response_count, feed.name)
        if response_count == 0:
            warehouse.create(feed.target, REJECTED_RESPONSES)
            return
        if feed.target is PRICE_HISTORY:
            target_changes = merge_points(warehouse, feeds.chart_points(validated))
        else:
            target_changes = [Change(feed.target, feeds.log_rows(validated))]
        rejects_change = Change(REJECTED_RESPONSES, feeds.rejected(validated))
        warehouse.publish(*target_changes, rejects_change, ledger.append(validated))


def upsert_price_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert flat daily records. The latest record for each coin and day unconditionally overwrites the stored row."""
    warehouse.publish(warehouse.open(PRICE_HISTORY).upsert(records, RECORD_RECENCY))


def _filter_unprocessed_responses(responses: DataFrame, ledger: Stored) -> DataFrame:
    """Return the responses whose ids are not yet in the ledger.

    Only ledger files that overlap the responses' id range are read. The lowest new id is computed from the id columns
    alone, then pushed down as a filter so the scan skips the files of old responses, including their bodies.
    """
    if not ledger.entries:
        return responses
    min_id, max_id = responses.agg(F.min("response_id"), F.max("response_id")).first()
    processed_ids = ledger.read().filter(
        col("response_id").between(lit(min_id), lit(max_id))
    )
    min_new_id = (
        responses.join(processed_ids, "response_id", "left_anti")
        .agg(F.min("response_id"))
        .first()[0]
    )
    is_recent = col("response_id") >= lit(min_new_id)
    return responses.filter(is_recent).join(
        processed_ids.filter(is_recent), "response_id", "left_anti"
    )
