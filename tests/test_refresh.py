"""End-to-end refresh tests covering the CLI and crash recovery. All API responses are synthetic."""

import pytest

from marketlens import tables
from marketlens.cli import EXIT_CHECKS_FAILED, main
from marketlens.models.views import ALL_VIEWS
from marketlens.plans import refresh as refresh_job
from marketlens.plans.access import run_sql
from marketlens.plans.refresh import refresh
from marketlens.quality.suite import DataQualityError
from marketlens.reports.stored import REPORTS, build_warehouse_report
from marketlens.sources import files
from marketlens.sources.feeds import MARKETS
from marketlens.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import (
    at,
    day,
    global_body,
    write_landing_file,
    market_element,
    millis,
    prices,
    quote,
    response,
)

STORED_TABLES = (
    *tables.RAW_TABLES,
    tables.RANK_SNAPSHOT,
    *tables.MARTS,
    MARKETS.seen,
    tables.REJECTED_RESPONSES,
)
QUOTED_NAME = 'O\'Coin "b"'


def write_poll_responses(landing_dir, poll_number: int, rank_of_a: int | None) -> str:
    page = [market_element("a", rank_of_a), market_element("b", 5, name=QUOTED_NAME)]
    chart = {
        "prices": [[millis(n), 10 + n] for n in range(poll_number + 1)],
        "market_caps": [],
        "total_volumes": [],
    }
    write_landing_file(
        landing_dir,
        tables.MARKET_PAYLOADS,
        [response(poll_number, page), response(100 + poll_number, None, None)],
    )
    write_landing_file(
        landing_dir, tables.GLOBAL_PAYLOADS, [response(poll_number, global_body())]
    )
    return write_landing_file(
        landing_dir, tables.CHART_PAYLOADS, [response(poll_number, chart, coin_id="b")]
    )


@pytest.fixture(scope="module")
def after_two_runs(spark, tmp_path_factory):
    """Return a warehouse refreshed after each of two polls, and a snapshot of its tables after the first run."""
    base_dir = tmp_path_factory.mktemp("runs")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    command = ["refresh", "--warehouse", warehouse.root, "--data"]
    assert (
        main(
            [
                *command,
                write_poll_responses(base_dir, 1, rank_of_a=3),
                "--run-at",
                at(30).isoformat(),
            ]
        )
        == 0
    )
    first_run_dfs = {table: warehouse.read(table) for table in STORED_TABLES}
    assert (
        main(
            [
                *command,
                write_poll_responses(base_dir, 2, rank_of_a=1),
                "--run-at",
                at(60).isoformat(),
            ]
        )
        == 0
    )
    return warehouse, first_run_dfs


def test_first_run_bootstraps_warehouse(after_two_runs):
    _, first_run_dfs = after_two_runs
    assert [first_run_dfs[table].count() for table in STORED_TABLES] == [
        2,
        1,
        2,
        2,
        2,
        2,
        0,
        2,
        1,
    ]
    assert (
        dict(first_run_dfs[tables.RANK_CHANGE_MART].dtypes)
        == tables.RANK_CHANGE_MART.types
    )


def test_second_run_adds_only_new_rows(after_two_runs):
    warehouse, _ = after_two_runs
    assert [warehouse.read(table).count() for table in STORED_TABLES] == [
        4,
        2,
        3,
        3,
        2,
        3,
        1,
        4,
        2,
    ]
    rank_changes_df = warehouse.read(tables.RANK_CHANGE_MART).select(
        "coin_id", "rank_change", "changed_at"
    )
    assert to_tuples(rank_changes_df) == [("a", -2, at(60))]


def test_reports_read_stored_marts(after_two_runs):
    warehouse, _ = after_two_runs
    assert [build_warehouse_report(warehouse, name).count() for name in REPORTS] == [
        1,
        2,
        2,
        1,
        3,
        3,
        2,
        1,
        1,
        1,
    ]
    assert to_tuples(
        build_warehouse_report(warehouse, "coin_series", QUOTED_NAME).select(
            "price_usd"
        )
    ) == [(10,), (11,), (12,)]
    assert build_warehouse_report(warehouse, "coin_series", "x' OR '1' = '1").isEmpty()
    assert build_warehouse_report(warehouse, "latest_prices", "unknown").isEmpty()


def test_sql_can_query_all_warehouse_tables_and_views(spark, after_two_runs, capsys):
    warehouse, _ = after_two_runs
    names = [table.name for table in (*STORED_TABLES[:7], *ALL_VIEWS)]
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name}) AS {name}" for name in names
    )
    result_df = run_sql(
        spark.newSession(), warehouse.root, f"SELECT {count_subqueries}"
    )
    assert to_tuples(result_df) == [(4, 2, 3, 3, 2, 3, 1, 2, 1, 3, 2, 3)]
    assert (
        main(
            [
                "sql",
                "SELECT direction FROM fct_coin_rank_changes",
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert "UP" in capsys.readouterr().out


def test_sql_returns_latest_data_after_each_refresh(spark, warehouse, tmp_path):
    for poll_number, rank in [(1, 3), (2, 1)]:
        refresh(
            spark,
            warehouse.root,
            write_poll_responses(tmp_path, poll_number, rank),
            at(30 * poll_number),
        )
        query = "SELECT market_cap_rank FROM fct_coin_performance WHERE coin_id = 'a'"
        assert (
            to_tuples(spark.sql(query))
            == to_tuples(run_sql(spark, warehouse.root, query))
            == [(rank,)]
        )


def test_analyses_run_without_modifying_warehouse(spark, after_two_runs, tmp_path):
    warehouse, _ = after_two_runs
    unused_paths_before = warehouse.unused_paths()

    def run_analysis(name: str) -> list[tuple]:
        options = [
            "--warehouse",
            warehouse.root,
            "--run-at",
            "2024-01-03T12:00",
            "--output",
            str(tmp_path / name),
        ]
        assert main(["analyse", name, *options]) == 0
        return sorted(to_tuples(spark.read.parquet(str(tmp_path / name))))

    assert run_analysis("history_universe") == [(1, "a"), (2, "b")]
    assert run_analysis("history_requests") == [
        ("a", 1, 90, day(-88), None),
        ("b", 2, 88, day(-88), day(2)),
    ]
    assert [row[-1] for row in run_analysis("quality_suite")] == [True] * 24
    assert warehouse.unused_paths() == unused_paths_before


def test_crash_at_each_commit_causes_no_data_loss_or_duplicates(
    spark, warehouse, tmp_path, monkeypatch, after_two_runs
):
    landing_dir = write_poll_responses(tmp_path, 1, rank_of_a=3)
    create_text = files.create_text
    crashed_paths = set()

    def crash_once_per_manifest(session, path, text):
        if path not in crashed_paths:
            crashed_paths.add(path)
            raise InterruptedError(path)
        return create_text(session, path, text)

    monkeypatch.setattr(files, "create_text", crash_once_per_manifest)
    quality_report = None
    while quality_report is None and len(crashed_paths) < 30:
        try:
            quality_report = refresh(spark, warehouse.root, landing_dir, at(30))
        except InterruptedError:
            continue

    assert (
        quality_report.passed
        and len(quality_report.results) == 24
        and len(crashed_paths) > len(refresh_job.STAGES)
    )
    for table, expected_df in after_two_runs[1].items():
        assert_same_rows(warehouse.read(table), expected_df)


def test_failed_stage_skips_downstream_stages_and_failed_checks_do_not_roll_back(
    spark, warehouse, tmp_path, monkeypatch
):
    landing_dir = write_poll_responses(tmp_path, 1, rank_of_a=None)

    def raise_storage_error(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh_job, "purge_expired_rows", raise_storage_error)
        refresh(spark, warehouse.root, landing_dir, at(30))
    assert warehouse.read(tables.MARKET_LOG).count() == 2 and not warehouse.has(
        tables.RANK_SNAPSHOT
    )

    monkeypatch.setattr(refresh_job, "load_feed", raise_storage_error)
    quality_report = refresh(spark, warehouse.root, landing_dir, at(30))
    assert {(row.column_name, row.failures) for row in quality_report.failed} == {
        ("market_cap_rank", 1)
    }
    assert warehouse.read(tables.PERFORMANCE_MART).count() == 2
    with pytest.raises(DataQualityError, match="2 of 24"):
        quality_report.raise_if_failed()
    assert main(["check", "--warehouse", warehouse.root]) == EXIT_CHECKS_FAILED


def test_individual_cli_commands_run_on_adopted_directory(
    spark, warehouse, tmp_path, capsys
):
    write_landing_file(
        tmp_path,
        tables.MARKET_LOG,
        [quote("a", at(n), name="Aco", market_cap_rank=9 - n) for n in range(3)],
    )
    data_dir = write_landing_file(
        tmp_path,
        tables.PRICE_RECORDS,
        [row | {"record_id": 1} for row in prices("a", [4])],
    )

    def run_cli(*args: str) -> None:
        assert main([*args, "--warehouse", warehouse.root]) == 0

    run_cli("adopt", "--data", data_dir)
    run_cli("upsert", "--data", data_dir)
    run_cli("snapshot", "--rebuild")
    run_cli("snapshot")
    run_cli("build", "--full-refresh")
    run_cli("repair", "--data", data_dir)
    run_cli("backfill")
    run_cli("stream", "live_markets", "--data", data_dir)
    run_cli("report", "latest_prices", "--output", str(tmp_path / "report"))
    assert to_tuples(spark.read.parquet(str(tmp_path / "report"))) == [
        ("a", "Aco", day(0), 4, None, 4.0, None)
    ]
    assert warehouse.read(tables.RANK_CHANGE_MART).count() == 2

    run_cli("tidy")
    assert capsys.readouterr().out.split() == warehouse.unused_paths() != []
    assert (
        main(["query", "latest_markets", "--data", data_dir]) == 0
        and "Aco" in capsys.readouterr().out
    )
