"""Registry of streams that can be started by name from a file source."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.json_values import allow_duplicate_json_keys
from marketlens.sources import feeds
from marketlens.sources.folder import stream_table
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming import change_capture, ingest, live_tables, poll_health
from marketlens.tables import GLOBAL_LOG, MARKET_LOG, PRICE_RECORDS, Table

# Maps each stream name to its start function and source tables.
STREAMS = {
    **{
        f"ingest_{feed.name}": (partial(ingest.ingest_feed, feed=feed), [feed.landing])
        for feed in feeds.FEEDS
    },
    "upsert_prices": (ingest.upsert_prices, [PRICE_RECORDS]),
    "change_capture": (change_capture.capture_rank_changes, [MARKET_LOG]),
    "live_markets": (live_tables.track_latest_markets, [MARKET_LOG]),
    "distinct_quotes": (live_tables.emit_distinct_quotes, [MARKET_LOG]),
    "hourly_candles": (live_tables.maintain_hourly_candles, [MARKET_LOG]),
    "poll_shares": (live_tables.maintain_dominance, [MARKET_LOG, GLOBAL_LOG]),
    "poll_health": (poll_health.watch_polls, [MARKET_LOG]),
}


def start_folder_stream(
    warehouse: Warehouse,
    name: str,
    data_dir: str,
    from_responses: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Start one of ``STREAMS``. If ``from_responses`` is set, parse log rows directly from the raw feed responses."""

    def read_source(table: Table) -> DataFrame:
        for feed in feeds.FEEDS:
            if from_responses and feed.target is table:
                return feeds.log_rows(
                    feeds.validate(
                        feed, stream_table(warehouse.spark, data_dir, feed.landing)
                    )
                )
        return stream_table(warehouse.spark, data_dir, table)

    if from_responses:
        allow_duplicate_json_keys(warehouse.spark)
    start_query, source_tables = STREAMS[name]
    return start_query(warehouse, *map(read_source, source_tables), every=every)
