"""Test that a job's reads and rewrites scale with new input, not with stored history. All rows are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.dataset as ds
import pytest

from marketlens import tables
from marketlens.plain_sql import statement
from marketlens.plans import latest_rows, loads, maintenance, marts, queries
from marketlens.plans.refresh import refresh
from marketlens.quality.suite import check_warehouse
from marketlens.reports.stored import build_warehouse_report
from marketlens.sources import files
from marketlens.sources.warehouse import Change, Stored, Warehouse
from tests.comparing import assert_same_rows, connect
from tests.odd_tables import write_edge_case_tables
from tests.rows import (
    at,
    make_df,
    global_body,
    write_landing_file,
    market_element,
    prices,
    quote,
    response,
    version,
)

GROWING_TABLES = (tables.RANK_SNAPSHOT, tables.RANK_CHANGE_MART, tables.HISTORY_MART)


def append(warehouse, table, rows):
    warehouse.publish(Change(table, make_df(warehouse.spark, table, rows)))


def run_after_poll(warehouse, landing_dir, poll_number: int) -> None:
    write_landing_file(
        landing_dir,
        tables.MARKET_PAYLOADS,
        [response(poll_number, [market_element(coin, poll_number) for coin in "ab"])],
    )
    write_landing_file(
        landing_dir, tables.GLOBAL_PAYLOADS, [response(poll_number, global_body())]
    )
    refresh(
        warehouse.spark,
        warehouse.root,
        write_landing_file(landing_dir, tables.CHART_PAYLOADS, []),
        at(30 * poll_number),
    )


def make_warehouse_with_history(spark, base_dir, days: int) -> Warehouse:
    """Seed a warehouse with a closed snapshot version and a price per past day for two coins, then refresh it once."""
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    closed_versions = [
        version(coin, n, at(days=n), at(days=n + 1))
        for coin in "ab"
        for n in range(-days, 0)
    ]
    append(warehouse, tables.RANK_SNAPSHOT, closed_versions)
    append(
        warehouse,
        tables.PRICE_HISTORY,
        [row for coin in "ab" for row in prices(coin, [1] * days, 3 - days)],
    )
    run_after_poll(warehouse, base_dir, 1)
    return warehouse


@pytest.fixture(scope="module")
def young_and_old(spark, tmp_path_factory) -> list[Warehouse]:
    return [
        make_warehouse_with_history(spark, tmp_path_factory.mktemp("aged"), days)
        for days in (15, 150)
    ]


def test_refresh_read_volume_is_independent_of_history_size(young_and_old, monkeypatch):
    read_by_folder = Stored.read_by_folder
    rows_read = []

    def read_and_count_rows(stored: Stored):
        if stored.table in GROWING_TABLES:
            paths = (
                urlparse(stored.warehouse.path(name)).path for name in stored.folders
            )
            rows_read[-1] += sum(ds.dataset(path).count_rows() for path in paths)
        return read_by_folder(stored)

    monkeypatch.setattr(Stored, "read_by_folder", read_and_count_rows)
    # Registering the tables as SQL views reads no rows, so exclude it from the count.
    monkeypatch.setattr("marketlens.plans.refresh.name_tables", lambda warehouse: None)
    for warehouse in young_and_old:
        rows_read.append(0)
        run_after_poll(warehouse, Path(urlparse(warehouse.root).path).parent, 2)
    assert 0 < rows_read[0] == rows_read[1] < 30


@pytest.mark.parametrize("name", ["current_rankings", "recent_moves"])
def test_current_state_reports_scan_only_open_partition(spark, young_and_old, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    report_df = build_warehouse_report(Warehouse(session, young_and_old[1].root), name)
    assert len(report_df.collect()) == 2
    scan = report_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numOutputRows").value() == 2
        and scan.metrics().apply("numPartitions").value() == 1
    )


def test_small_upsert_and_repair_rewrite_only_affected_buckets(spark, warehouse):
    warehouse.create(*tables.RAW_TABLES)
    append(
        warehouse,
        tables.PRICE_HISTORY,
        [row for coin in range(100) for row in prices(str(coin), [1, 2])],
    )
    views = marts.build_models(warehouse)
    folders_before = {
        table: set(warehouse.open(table).folders)
        for table in (tables.PRICE_HISTORY, tables.HISTORY_MART)
    }
    records_df = make_df(
        spark,
        tables.PRICE_RECORDS,
        [prices(str(coin), [3])[0] | {"record_id": coin} for coin in range(5)],
    )

    merged_df = (
        warehouse.open(tables.PRICE_HISTORY)
        .upsert(records_df, loads.RECORD_RECENCY)
        .rows
    )
    unchanged_plan, updates_plan = (
        merged_df._jdf.queryExecution().sparkPlan().children().apply(i).toString()
        for i in (0, 1)
    )
    assert (
        "BroadcastHashJoin" in unchanged_plan
        and "Window" not in unchanged_plan
        and "FileScan" not in updates_plan
    )

    loads.upsert_price_records(warehouse, records_df)
    warehouse.publish(marts.repair_price_history(warehouse, views.coins, records_df))
    for table, folders in folders_before.items():
        assert (
            len(folders) == warehouse.buckets
            and 1 <= len(folders - warehouse.open(table).folders.keys()) <= 5
        )
        assert_same_rows(
            warehouse.read(table).groupBy("price_usd").count(),
            [(1, 95), (2, 100), (3, 5)],
        )


def test_purged_partition_is_not_reprocessed_as_new_data(warehouse):
    append(
        warehouse,
        tables.MARKET_LOG,
        [quote("a", at(minutes, days=-90)) for minutes in (0, 120)],
    )
    latest_rows.remember_latest_rows(warehouse)
    maintenance.purge_expired_rows(warehouse, at(60))
    assert (
        warehouse.read(tables.MARKET_LOG).count()
        == latest_rows.read_latest_row_candidates(warehouse).count()
        == 1
    )


def test_cached_check_results_reflect_appended_and_replaced_folders(warehouse):
    def get_failure_counts() -> list[int]:
        return [
            result.failures
            for result in check_warehouse(
                warehouse, marts.publish_warehouse_views(warehouse)
            ).failed
        ]

    warehouse.create(*tables.RAW_TABLES, *tables.MARTS)
    for expected in (2, 4):
        append(warehouse, tables.PRICE_HISTORY, prices(None, [1, 2, None]))
        assert get_failure_counts() == get_failure_counts() == [expected]
    valid_df = make_df(warehouse.spark, tables.PRICE_HISTORY, prices("a", [1]))
    warehouse.publish(warehouse.open(tables.PRICE_HISTORY).replace(valid_df))
    assert get_failure_counts() == []


def test_finds_latest_manifest_without_listing_all_manifests(
    spark, warehouse, monkeypatch
):
    for commit_number in range(1, 106):
        warehouse.publish(progress={"job": commit_number})
    last_match, listed_paths = files.last_match, []
    monkeypatch.setattr(
        files,
        "last_match",
        lambda *args: listed_paths.extend(files.matches(*args)) or last_match(*args),
    )
    assert (
        Warehouse(spark, warehouse.root).progress("job") == 105
        and len(listed_paths) == 6
    )


def run_reference_sql_refreshes(data_dir: Path):
    """Replay successive refreshes in DuckDB using each job's reference SQL, and return a per-coin summary."""
    conn = connect(data_dir)
    run_times = queries.DEFAULT_RUN_TIMES
    payload_tables = {
        name: conn.table(name).to_arrow_table()
        for name in ("market_payloads", "chart_payloads")
    }

    def materialize(name: str, sql: str) -> None:
        conn.from_arrow(conn.sql(sql).to_arrow_table()).create_view(name)

    materialize("mart", f"FROM ({statement('build_price_history')}) LIMIT 0")
    for run_index, run_at in enumerate(run_times):
        for name, responses in payload_tables.items():
            run_indices = [
                sum(extracted_at > cutoff for cutoff in run_times[:-1])
                for extracted_at in responses["extracted_at"].to_pylist()
            ]
            conn.from_arrow(
                responses.filter([index == run_index for index in run_indices])
            ).create_view(name)
        retention_filter = f"extracted_at + INTERVAL 90 DAY >= '{run_at}'"
        materialize(
            "raw_coins_markets",
            f"FROM ({statement('load_markets_feed')}) WHERE {retention_filter}",
        )
        materialize("raw_price_history", statement("load_chart_feed"))
        materialize(
            "coin_rank_snapshot",
            statement("snapshot_coin_ranks").replace("'2024-04-15'", f"'{run_at}'"),
        )
        incremental_sql = f"FROM ({statement('build_price_history')}) WHERE price_date > ALL (SELECT price_date FROM mart)"
        materialize("mart", f"FROM mart UNION ALL {incremental_sql}")
    materialize("moves", statement("build_rank_changes"))
    return conn.sql("""
        SELECT coin,
               (SELECT count(*) FROM raw_coins_markets WHERE id = coin),
               (SELECT count(*) FROM coin_rank_snapshot WHERE coin_id = coin),
               (SELECT count(*) FROM moves WHERE coin_id = coin),
               (SELECT count(*) FROM mart WHERE coin_id = coin),
               (SELECT count(*) FROM moves WHERE coin_id = coin AND is_current),
               (SELECT count(*) FROM mart WHERE coin_id = coin AND is_90d_high),
               (SELECT max(valid_from) FROM coin_rank_snapshot WHERE coin_id = coin),
               (SELECT max(price_date) FROM mart WHERE coin_id = coin),
               (SELECT arg_max(price_usd, price_date) FROM mart WHERE coin_id = coin)
        FROM (SELECT id AS coin FROM raw_coins_markets
              UNION SELECT coin_id FROM coin_rank_snapshot
              UNION SELECT coin_id FROM mart)
        WHERE coin IS NOT NULL
    """).to_arrow_table()


def test_successive_refreshes_match_reference_sql(spark, data_root, tmp_path):
    write_edge_case_tables(tmp_path, seed=4)
    for data_dir in (data_root / "sf0.01", tmp_path):
        assert_same_rows(
            queries.successive_refreshes(spark, str(data_dir)),
            run_reference_sql_refreshes(data_dir),
        )
