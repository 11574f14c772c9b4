"""Streaming ingestion of API responses and daily price records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.top import first_per_group, desc_nulls_first
from marketlens.plans.loads import POINT_RECENCY, RECORD_RECENCY, load_feed
from marketlens.sources.feeds import Feed
from marketlens.sources.warehouse import Change, Warehouse
from marketlens.streaming.sink import start_stream
from marketlens.tables import (
    PRICE_HISTORY,
    PRICE_RECORDS,
    REJECTED_RESPONSES,
    TIME,
    Table,
)


def _define_recency_table(name: str, recency_types: dict[str, str]) -> Table:
    """Define a table that tracks the recency of each streamed price history row, so stale updates can be ignored."""
    column_types = {**PRICE_HISTORY.pick(*PRICE_HISTORY.key), **recency_types}
    return Table(
        name,
        column_types,
        PRICE_HISTORY.key,
        partitioned_by="price_date",
        bucketed_by="coin_id",
    )


APPLIED_RECORDS = _define_recency_table(
    "applied_price_records", PRICE_RECORDS.pick(*RECORD_RECENCY)
)
APPLIED_POINTS = _define_recency_table(
    "applied_chart_points", dict(zip(POINT_RECENCY, (TIME, "bigint", "int")))
)


def ingest_feed(
    warehouse: Warehouse, responses_df: DataFrame, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Run a feed's batch load on each micro-batch of responses, sharing deduplication state with the batch job.

    The latest streamed chart point per coin and day is kept, regardless of arrival order or batch boundaries.
    """

    def load_batch(step_warehouse: Warehouse, batch: DataFrame) -> None:
        load_feed(
            step_warehouse,
            feed,
            batch,
            merge_points=partial(_upsert_newer_rows, APPLIED_POINTS),
        )

    tables_to_compact = [feed.target, feed.seen, REJECTED_RESPONSES]
    return start_stream(
        responses_df,
        warehouse,
        f"ingest_{feed.name}",
        load_batch,
        every,
        tables_to_compact,
    )


def upsert_prices(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record per coin and day into the price history, regardless of arrival order."""

    def upsert_batch(step_warehouse: Warehouse, batch: DataFrame) -> None:
        step_warehouse.publish(
            *_upsert_newer_rows(APPLIED_RECORDS, step_warehouse, batch)
        )

    return start_stream(records, warehouse, "upsert_prices", upsert_batch, every)


def _upsert_newer_rows(
    recency_table: Table, warehouse: Warehouse, rows: DataFrame
) -> list[Change]:
    """Upsert rows newer than those already applied. Ranks only the batch's keys and rewrites only its buckets."""
    key_columns = list(PRICE_HISTORY.key)
    recency_columns = [
        column for column in recency_table.columns if column not in key_columns
    ]
    recency_snapshot = warehouse.open(recency_table).touched_by(rows)
    history_snapshot = warehouse.open(PRICE_HISTORY)
    existing_df = recency_snapshot.read().join(
        rows.select(key_columns).distinct(), key_columns, "left_semi"
    )
    candidates_df = existing_df.unionByName(
        rows.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    updates_df = first_per_group(
        candidates_df, key_columns, desc_nulls_first(*recency_columns, "is_new")
    ).filter("is_new")
    return [
        snapshot.upsert(updates_df, drawn_from=rows)
        for snapshot in (recency_snapshot, history_snapshot)
    ]
