"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from marketlens import tables
from marketlens.catalog import discover_queries
from marketlens.plans import access, loads, maintenance, marts, snapshots
from marketlens.plans.refresh import STAGES, refresh
from marketlens.quality.suite import Verdict, check_warehouse
from marketlens.reports.stored import REPORTS, build_warehouse_report
from marketlens.session import cached, create_session, local_mode_settings
from marketlens.sources import files
from marketlens.sources.folder import read_table, table_path
from marketlens.sources.warehouse import DEFAULT_BUCKETS, Warehouse
from marketlens.streaming.catalog import STREAMS, start_folder_stream

EXIT_CHECKS_FAILED = 3


def _adopt(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Start a warehouse from the raw tables and the snapshot in a folder, without copying them."""
    paths = {
        table: table_path(options.data, table)
        for table in (*tables.RAW_TABLES, tables.RANK_SNAPSHOT)
    }
    present = {
        table: path
        for table, path in paths.items()
        if files.exists(warehouse.spark, path)
    }
    if not present:
        raise SystemExit(
            f"{options.data} holds none of the tables {', '.join(table.name for table in paths)}."
        )
    warehouse.create(*paths, adopting=present)


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> Verdict | None:
    """Do one whole run: load, purge, snapshot, build and test."""
    warehouse.create(*tables.RAW_TABLES)
    limits = {"stop_after": options.stop_after, "fetched_by": options.fetched_by}
    return refresh(
        warehouse.spark, warehouse.root, options.data, options.run_at, **limits
    )


def _upsert(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Upsert a folder's daily price records into the history."""
    loads.upsert_price_records(
        warehouse, read_table(warehouse.spark, options.data, tables.PRICE_RECORDS)
    )


def _snapshot(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Advance the rank snapshot by one run, rebuild it from the market log, or repair it."""
    if options.rebuild:
        snapshots.rebuild_snapshot(warehouse)
    elif options.repair:
        snapshots.repair_snapshot(warehouse)
    else:
        with cached(marts.publish_warehouse_views(warehouse).coins) as coins:
            snapshots.advance_snapshot(warehouse, coins, options.run_at)


def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Build the three marts from the stored tables."""
    marts.build_models(warehouse, options.full_refresh)


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """After an upsert, rebuild the price-history mart for the coins of a folder's daily price records."""
    records = read_table(warehouse.spark, options.data, tables.PRICE_RECORDS)
    warehouse.publish(
        marts.repair_price_history(
            warehouse, marts.publish_warehouse_views(warehouse).coins, records
        )
    )


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Store the end-of-day performance of past days."""
    marts.backfill_daily_performance(warehouse, options.first_day, options.last_day)


def _check(warehouse: Warehouse, options: argparse.Namespace) -> Verdict:
    """Run the 24 data tests."""
    return check_warehouse(warehouse, marts.publish_warehouse_views(warehouse))


def _tidy(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge the small folders that appends leave, and print the paths that are no longer used."""
    maintenance.compact_small_folders(warehouse, *maintenance.APPENDED_TABLES)
    for path in warehouse.unused_paths():
        print(path)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Show a report from the stored marts."""
    return build_warehouse_report(warehouse, options.name, options.coin)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Answer SQL that names the stored tables and the views."""
    return access.run_sql(warehouse.spark, warehouse.root, options.statement)


def _analyse(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run any analysis, audit or model on the stored tables, or plan the history requests of a run."""
    return access.analyse(warehouse.spark, warehouse.root, options.name, options.run_at)


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Follow the files that arrive in a folder."""
    start_folder_stream(
        warehouse, options.name, options.data, options.from_responses, options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run any job, report or analysis on a plain folder of tables, which is left unchanged."""
    return discover_queries()[options.name](spark, options.data)


def _parser() -> argparse.ArgumentParser:
    shared = {
        "--warehouse": {"required": True, "help": "the warehouse's root folder"},
        "--data": {
            "required": True,
            "help": "a folder with the input tables, each as <table>.parquet",
        },
        "--run-at": {
            "type": datetime.fromisoformat,
            "default": datetime.now(timezone.utc),
            "help": "the run time, in UTC unless it has a zone; by default now",
        },
        "--fetched-by": {
            "type": datetime.fromisoformat,
            "help": "leave responses fetched after this to later runs",
        },
        "--buckets": {
            "type": int,
            "default": DEFAULT_BUCKETS,
            "help": "the buckets of coins in a new warehouse",
        },
        "--repair": {
            "action": "store_true",
            "help": "mend left-open and overlapping versions, and their mart",
        },
        "statement": {"help": "one Spark SQL query"},
        "--stop-after": {"choices": STAGES, "help": "end the run after this stage"},
        "--rebuild": {
            "action": "store_true",
            "help": "replace the snapshot; follow with build --full-refresh",
        },
        "--full-refresh": {
            "action": "store_true",
            "help": "rebuild the incremental marts too",
        },
        "--first-day": {
            "type": date.fromisoformat,
            "help": "by default the market log's first",
        },
        "--last-day": {
            "type": date.fromisoformat,
            "help": "by default the market log's last",
        },
        "--coin": {"help": "a coin's name, for coin_series and latest_prices"},
        "--from-responses": {
            "action": "store_true",
            "help": "take a log's rows from its feed's landed responses",
        },
        "--every": {
            "help": "keep polling at this interval, such as '30 minutes'; by default end when caught up"
        },
        "--output": {
            "help": "write all rows to this new Parquet folder instead of printing the first"
        },
    }
    parser = argparse.ArgumentParser(
        prog="marketlens",
        epilog=f"Exit status {EXIT_CHECKS_FAILED} means failed data tests.",
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine with so many cores, not on the cluster",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *flags: str, names: Sequence[str] = ()) -> None:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, warehouse=None, buckets=DEFAULT_BUCKETS)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=f"one of {', '.join(names)}"
            )
        for flag in flags:
            subparser.add_argument(flag, **shared[flag])

    command(_adopt, "--warehouse", "--data", "--buckets")
    command(
        _refresh,
        "--warehouse",
        "--data",
        "--run-at",
        "--fetched-by",
        "--stop-after",
        "--buckets",
    )
    command(_upsert, "--warehouse", "--data")
    command(_snapshot, "--warehouse", "--run-at", "--rebuild", "--repair")
    command(_build, "--warehouse", "--full-refresh")
    command(_repair, "--warehouse", "--data")
    command(_backfill, "--warehouse", "--first-day", "--last-day")
    command(_check, "--warehouse")
    command(_tidy, "--warehouse")
    command(_report, "--warehouse", "--coin", "--output", names=list(REPORTS))
    command(_sql, "statement", "--warehouse", "--output")
    command(
        _analyse, "--warehouse", "--run-at", "--output", names=access.analysis_names()
    )
    command(
        _stream,
        "--warehouse",
        "--data",
        "--from-responses",
        "--every",
        names=list(STREAMS),
    )
    command(_query, "--data", "--output", names=sorted(discover_queries()))
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    settings = local_mode_settings(options.cores) if options.cores else {}
    spark = SparkSession.getActiveSession() or create_session(settings=settings)

    result = options.run(
        (
            Warehouse(spark, options.warehouse, options.buckets)
            if options.warehouse
            else spark
        ),
        options,
    )
    if isinstance(result, DataFrame):
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(100, truncate=40)
    return (
        EXIT_CHECKS_FAILED if isinstance(result, Verdict) and not result.passed else 0
    )
