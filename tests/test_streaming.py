"""Compare each stream with its batch SQL equivalent, including out-of-order data and restarts between batches."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketlens import tables
from marketlens.plain_sql import statement
from marketlens.plans.loads import load_feed
from marketlens.sources import files
from marketlens.sources.feeds import CHART, MARKETS
from marketlens.sources.folder import stream_table, table_path
from marketlens.sources.warehouse import Change
from marketlens.streaming import live_tables, poll_health
from marketlens.streaming.catalog import STREAMS, start_folder_stream
from marketlens.streaming.ingest import ingest_feed
from tests.comparing import assert_same_rows, connect
from tests.odd_tables import write_edge_case_tables
from tests.rows import (
    at,
    make_df,
    write_landing_file,
    market_element,
    millis,
    quote,
    response,
    version,
)

# Maps each stream to its output tables and the batch SQL that produces their expected rows.
EXPECTED = {
    "ingest_markets": {
        tables.MARKET_LOG: statement("stream_markets_ingest"),
        tables.REJECTED_RESPONSES: f"FROM ({statement('rejected_responses')}) WHERE feed = 'markets'",
    },
    "ingest_global": {tables.GLOBAL_LOG: statement("stream_global_ingest")},
    "ingest_chart": {tables.PRICE_HISTORY: statement("load_chart_feed")},
    "upsert_prices": {tables.PRICE_HISTORY: statement("stream_price_upsert")},
    "change_capture": {
        tables.RANK_SNAPSHOT: statement("backfill_rank_snapshot"),
        tables.RANK_CHANGE_MART: statement("stream_rank_changes"),
    },
    "live_markets": {live_tables.LIVE_MARKETS: statement("stream_latest_markets")},
    "distinct_quotes": {
        live_tables.DISTINCT_QUOTES: statement("stream_distinct_quotes")
    },
    "hourly_candles": {live_tables.HOURLY_CANDLES: statement("stream_hourly_candles")},
    "poll_shares": {live_tables.POLL_SHARES: statement("stream_dominance")},
    "poll_health": {
        poll_health.POLL_HEALTH: statement("stream_poll_health"),
        poll_health.POLL_ALERTS: f"SELECT * EXCLUDE (passed) FROM ({statement('stream_poll_health')}) WHERE NOT passed",
    },
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=2)
    return data_dir


def run_stream_to_completion(warehouse, name, landing_dir):
    start_folder_stream(warehouse, name, str(landing_dir)).awaitTermination()


def assert_equals_batch(warehouse, name, data_dir):
    for table, sql in EXPECTED[name].items():
        expected = connect(data_dir).sql(sql).to_arrow_table()
        actual_df = (
            live_tables.read_dominance(warehouse)
            if table is live_tables.POLL_SHARES
            else warehouse.read(table)
        )
        assert expected.num_rows > 0
        assert_same_rows(actual_df.select(expected.column_names), expected)


@pytest.mark.parametrize("name", EXPECTED)
def test_stream_matches_batch_with_out_of_order_data_and_crashes(
    warehouse, odd_dir, tmp_path, monkeypatch, name
):
    warehouse.create(
        tables.PRICE_HISTORY,
        adopting={tables.PRICE_HISTORY: table_path(odd_dir, tables.PRICE_HISTORY)},
    )
    original_create_text = files.create_text

    def crash_before_publishing(*_):
        raise InterruptedError("made-up crash")

    def crash_after_publishing(*args):
        original_create_text(*args)
        raise InterruptedError("made-up crash")

    for batch_index, crash_fn in enumerate(
        [None, crash_before_publishing, crash_after_publishing]
    ):
        for table in STREAMS[name][1]:
            rows = pq.read_table(table_path(odd_dir, table))
            write_landing_file(
                tmp_path,
                table,
                rows.filter(
                    np.random.default_rng(0).integers(3, size=len(rows)) == batch_index
                ),
            )
        if crash_fn:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(files, "create_text", crash_fn)
                run_stream_to_completion(warehouse, name, tmp_path)
        run_stream_to_completion(warehouse, name, tmp_path)
    assert_equals_batch(warehouse, name, odd_dir)


def test_late_rows_split_merge_and_replace_stored_versions(warehouse, tmp_path):
    def make_observation(days: int, rank: int | None, coin_id: str = "a") -> dict:
        return quote(coin_id, at(days=days), market_cap_rank=rank)

    batches = {
        "start": [
            make_observation(0, 1),
            make_observation(40, 2),
            make_observation(80, 2),
            make_observation(120, 3),
            *(make_observation(n, n, "b") for n in (0, 1, 50, 115)),
        ],
        "in order": [
            make_observation(130, 3),
            make_observation(140, 4),
            make_observation(140, 1, "c"),
        ],
        "between two equal observations": [make_observation(60, None)],
        "winning the tie of an opening row": [make_observation(120, 4)],
        "before everything": [make_observation(-40, 1)],
        "nothing usable": [make_observation(10, 5, None)],
    }
    for rows in batches.values():
        run_stream_to_completion(
            warehouse,
            "change_capture",
            write_landing_file(tmp_path, tables.MARKET_LOG, rows),
        )
        assert_equals_batch(warehouse, "change_capture", tmp_path)


def test_in_order_rows_do_not_rewrite_closed_versions(warehouse, tmp_path):
    closed_folders = set()
    for poll in range(4):
        rows = [quote("a", at(30 * poll), market_cap_rank=poll)]
        run_stream_to_completion(
            warehouse,
            "change_capture",
            write_landing_file(tmp_path, tables.MARKET_LOG, rows),
        )
        partition_by_folder = {
            **warehouse.open(tables.RANK_SNAPSHOT).folders,
            **warehouse.open(tables.RANK_CHANGE_MART).folders,
        }
        assert closed_folders <= partition_by_folder.keys()
        closed_folders = {
            folder
            for folder, partition in partition_by_folder.items()
            if partition != tables.OPEN_PARTITION
        }
    assert closed_folders


def test_late_file_with_old_modification_time_is_processed(warehouse, tmp_path):
    run_stream_to_completion(
        warehouse,
        "live_markets",
        write_landing_file(tmp_path, tables.MARKET_LOG, [quote("a", at())]),
    )
    existing_files = set(tmp_path.glob("*.parquet/*"))
    write_landing_file(tmp_path, tables.MARKET_LOG, [quote("b", at())])
    (late_file,) = set(tmp_path.glob("*.parquet/*")) - existing_files
    os.utime(late_file, (at().timestamp(),) * 2)
    run_stream_to_completion(warehouse, "live_markets", tmp_path)
    assert_equals_batch(warehouse, "live_markets", tmp_path)


def test_live_table_can_stream_from_raw_responses(warehouse, tmp_path):
    responses = [
        response(response_id, [market_element("a", price=price)])
        for response_id, price in enumerate([1, 2, "n/a"])
    ]
    landing_dir = write_landing_file(tmp_path, tables.MARKET_PAYLOADS, responses)
    start_folder_stream(
        warehouse, "live_markets", landing_dir, from_responses=True
    ).awaitTermination()
    assert_same_rows(
        warehouse.read(live_tables.LIVE_MARKETS).select("price_usd", "rows_seen"),
        [(2, 2)],
    )


def test_stream_skips_responses_already_processed_by_batch_load(
    spark, warehouse, tmp_path
):
    def make_chart_response(response_id: int, price: int) -> dict:
        return response(
            response_id,
            {"prices": [[millis(0), price]], "market_caps": [], "total_volumes": []},
            coin_id="a",
        )

    load_feed(
        warehouse, CHART, make_df(spark, CHART.landing, [make_chart_response(1, 10)])
    )
    for chart_response in (make_chart_response(2, 20), make_chart_response(1, 10)):
        run_stream_to_completion(
            warehouse,
            "ingest_chart",
            write_landing_file(tmp_path, CHART.landing, [chart_response]),
        )
        assert_same_rows(
            warehouse.read(tables.PRICE_HISTORY).select("price_usd"), [(20,)]
        )


def test_older_chart_response_in_later_batch_does_not_overwrite_newer(
    spark, warehouse, tmp_path
):
    for age_minutes, response_id in enumerate((1, 2)):
        body = {
            "prices": [[millis(0), 10 * response_id]],
            "market_caps": [],
            "total_volumes": [],
        }
        existing_files = set(tmp_path.glob("*.parquet/*"))
        write_landing_file(
            tmp_path, CHART.landing, [response(response_id, body, coin_id="a")]
        )
        (new_file,) = set(tmp_path.glob("*.parquet/*")) - existing_files
        os.utime(new_file, (at(-age_minutes).timestamp(),) * 2)
    responses_df = stream_table(spark, str(tmp_path), CHART.landing, files_per_batch=1)
    ingest_feed(warehouse, responses_df, CHART).awaitTermination()
    assert warehouse.progress("streams/ingest_chart")["batch"] == 1
    assert_same_rows(warehouse.read(tables.PRICE_HISTORY).select("price_usd"), [(20,)])


@pytest.mark.parametrize(
    "table",
    [live_tables.HOURLY_CANDLES, live_tables.POLL_SHARES],
    ids=lambda table: table.name,
)
def test_new_poll_does_not_rewrite_earlier_hourly_partitions(
    warehouse, tmp_path, table
):
    previous_folders = set()
    for minutes in (0, 60):
        write_landing_file(
            tmp_path,
            tables.GLOBAL_LOG,
            [{"extracted_at": at(minutes), "total_market_cap_usd": 100}],
        )
        run_stream_to_completion(
            warehouse,
            table.name,
            write_landing_file(
                tmp_path, tables.MARKET_LOG, [quote("a", at(minutes), current_price=1)]
            ),
        )
        assert previous_folders < warehouse.open(table).folders.keys()
        previous_folders = set(warehouse.open(table).folders)


def test_compaction_bounds_active_folder_count_across_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("marketlens.plans.maintenance.MAX_FOLDERS", 1)
    for response_id in range(8):
        write_landing_file(
            tmp_path, MARKETS.landing, [response(response_id, [market_element("a")])]
        )
    ingest_feed(
        warehouse, stream_table(spark, str(tmp_path), MARKETS.landing, 1), MARKETS
    ).awaitTermination()
    for table in (tables.MARKET_LOG, MARKETS.seen):
        assert (
            len(warehouse.open(table).folders) <= 3
            and warehouse.read(table).count() == 8
        )


def test_change_capture_rejects_snapshot_written_by_batch_runs(
    spark, warehouse, tmp_path
):
    warehouse.publish(
        Change(
            tables.RANK_SNAPSHOT,
            make_df(spark, tables.RANK_SNAPSHOT, [version("a", 1, at())]),
        )
    )
    with pytest.raises(StreamingQueryException, match="batch runs"):
        run_stream_to_completion(
            warehouse,
            "change_capture",
            write_landing_file(tmp_path, tables.MARKET_LOG, [quote("a", at(5))]),
        )


def test_stream_rejects_replaced_checkpoint(warehouse, tmp_path):
    warehouse.publish(
        progress={"streams/live_markets": {"checkpoint": "an earlier one", "batch": 0}}
    )
    with pytest.raises(StreamingQueryException, match="was replaced"):
        run_stream_to_completion(
            warehouse,
            "live_markets",
            write_landing_file(tmp_path, tables.MARKET_LOG, [quote("a", at())]),
        )
