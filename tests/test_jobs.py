"""Test batch jobs across multiple runs against the same warehouse."""

import random
from datetime import datetime, timedelta

import pytest

from marketlens.models import history, ranks, staging
from marketlens.models.ranks import DOWN, UNCHANGED, UP
from marketlens.plans import (
    latest_rows,
    loads,
    maintenance,
    marts,
    rank_marts,
    snapshots,
)
from marketlens.quality.audits import find_snapshot_violations
from marketlens.reports.dashboard import move_summary
from marketlens.sources import feeds
from marketlens.sources.folder import table_path
from marketlens.sources.warehouse import Change
from marketlens.tables import (
    BAD_QUOTES,
    BAD_VERSIONS,
    CLEAN_QUOTES,
    COMPACT_MARKET_LOG,
    DAILY_PERFORMANCE,
    GLOBAL_LOG,
    HISTORY_MART,
    MARKET_LOG,
    OPEN_PARTITION,
    PRICE_HISTORY,
    PRICE_RECORDS,
    RANK_CHANGE_MART,
    RANK_SNAPSHOT,
    RAW_TABLES,
    REJECTED_RESPONSES,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import (
    at,
    day,
    make_df,
    write_landing_file,
    market_element,
    millis,
    prices,
    quote,
    response,
    version,
)


def append(warehouse, table, rows):
    warehouse.publish(Change(table, make_df(warehouse.spark, table, rows)))


def upsert(warehouse, rows):
    records = [row | {"record_id": record_id} for record_id, row in enumerate(rows)]
    loads.upsert_price_records(
        warehouse, make_df(warehouse.spark, PRICE_RECORDS, records)
    )


def folders(warehouse, table):
    return {
        partition: folder for folder, partition in warehouse.open(table).folders.items()
    }


def test_responses_load_exactly_once_even_with_out_of_order_ids(spark, warehouse):
    # The truncated body is synthetic.
    responses = [
        response(5, [market_element("a")] * 2),
        response(6, '[{"id'),
        response(2, [market_element("b")]),
    ]
    for num_landed in (2, 2, 3, 3):
        loads.load_feed(
            warehouse,
            feeds.MARKETS,
            make_df(spark, feeds.MARKETS.landing, responses[:num_landed]),
        )
    loaded_df = warehouse.read(MARKET_LOG).select("id", "extracted_at")
    assert_same_rows(loaded_df, [("a", at(5)), ("a", at(5)), ("b", at(2))])
    rejected_df = warehouse.read(REJECTED_RESPONSES).select(
        "response_id", "payload", "reason"
    )
    assert to_tuples(rejected_df) == [(6, '[{"id', "malformed_json")]


def test_upserts_last_chart_point_per_day_including_nulls(spark, warehouse):
    append(
        warehouse,
        PRICE_HISTORY,
        prices("a", [7, 7], market_cap_usd=70, extracted_at=at(days=30)),
    )
    body = {
        "prices": [[millis(1, 600), 3], [millis(1), 2]],
        "market_caps": [[millis(1, 600), 30]],
        "total_volumes": [],
    }
    loads.load_feed(
        warehouse,
        feeds.CHART,
        make_df(spark, feeds.CHART.landing, [response(1, body, coin_id="a")]),
    )
    assert_same_rows(
        warehouse.read(PRICE_HISTORY),
        [("a", day(0), 7, 70, None, at(days=30)), ("a", day(1), 2, None, None, at(1))],
    )


@pytest.mark.parametrize(
    "cutoff", [datetime(2024, 1, 16), datetime(2024, 1, 16, 12, 30)]
)
def test_purge_retains_rows_at_or_after_cutoff_without_rewriting_later_partitions(
    warehouse, cutoff
):
    retained = [
        cutoff,
        cutoff + timedelta(days=1),
        cutoff + timedelta(days=1),
        cutoff + timedelta(days=200),
        None,
    ]
    expired = [cutoff - timedelta(microseconds=1), cutoff - timedelta(days=40)]
    for table in maintenance.EXPIRING_LOGS:
        append(warehouse, table, [{"extracted_at": ts} for ts in retained + expired])
    original_folder = folders(warehouse, MARKET_LOG)["2024-01-17"]

    for _ in range(2):
        maintenance.purge_expired_rows(warehouse, cutoff + timedelta(days=90))
        for table in maintenance.EXPIRING_LOGS:
            assert_same_rows(
                warehouse.read(table).select("extracted_at"), zip(retained)
            )
    assert folders(warehouse, MARKET_LOG)["2024-01-17"] == original_folder


def test_materialized_latest_rows_reflect_appends_and_purges(warehouse):
    def assert_matches_full_log(expected_count: int) -> None:
        candidates_df = latest_rows.read_latest_row_candidates(warehouse)
        assert candidates_df.count() == expected_count
        assert_same_rows(
            staging.latest_markets(candidates_df),
            staging.latest_markets(warehouse.read(MARKET_LOG)),
        )

    append(
        warehouse,
        MARKET_LOG,
        [quote("gone", at(days=-91)), *(quote("a", at(n), ath=n) for n in range(5))],
    )
    latest_rows.remember_latest_rows(warehouse)
    assert_matches_full_log(expected_count=2)
    append(
        warehouse,
        MARKET_LOG,
        [quote("a", at(days=-3)), quote("a", at(4)), quote(None, at())],
    )
    assert_matches_full_log(expected_count=5)
    maintenance.purge_expired_rows(warehouse, at())
    latest_rows.remember_latest_rows(warehouse)
    assert_matches_full_log(expected_count=2)


def extend_by_the_mark(warehouse):
    return [rank_marts.extend_rank_changes(warehouse, warehouse.read(RANK_SNAPSHOT))]


@pytest.mark.parametrize("merge", [extend_by_the_mark, rank_marts.update_rank_changes])
def test_snapshot_runs_and_incremental_rank_changes(spark, warehouse, merge):
    runs = {
        at(0): {"a": (1, 10, 100), "b": (2, 5, 50), "c": (3, 1, None)},
        at(150): {"a": (2, 4, 40), "b": (1, 5, 50), "c": (3, 1, None)},
        at(180): {"a": (2, 4.5, 45), "c": (3, 1, 10)},
    }
    closed_folders = set()
    for run_at, coins in runs.items():
        quotes = [
            quote(
                coin,
                run_at,
                name=f"Name of {run_at}",
                market_cap_rank=rank,
                current_price=price,
                market_cap=cap,
            )
            for coin, (rank, price, cap) in coins.items()
        ]
        for _ in range(2):
            snapshots.advance_snapshot(
                warehouse,
                staging.latest_markets(make_df(spark, MARKET_LOG, quotes)),
                run_at,
            )
            warehouse.publish(*merge(warehouse))
        partition_by_folder = warehouse.open(RANK_SNAPSHOT).folders
        assert closed_folders <= partition_by_folder.keys()
        closed_folders = {
            folder
            for folder, partition in partition_by_folder.items()
            if partition != OPEN_PARTITION
        }

    mart_df = warehouse.read(RANK_CHANGE_MART)
    assert warehouse.read(RANK_SNAPSHOT).count() == 7
    assert_same_rows(
        mart_df[
            "coin_id",
            "changed_at",
            "previous_rank",
            "current_rank",
            "rank_change",
            "direction",
            "valid_until",
        ],
        [
            ("a", at(150), 1, 2, 1, DOWN, at(180)),
            ("a", at(180), 2, 2, 0, UNCHANGED, None),
            ("b", at(150), 2, 1, -1, UP, None),
            ("c", at(180), 3, 3, 0, UNCHANGED, None),
        ],
    )
    assert_same_rows(mart_df, ranks.build_rank_changes(warehouse.read(RANK_SNAPSHOT)))
    assert to_tuples(move_summary(mart_df)) == [(3, 1, 0)]


@pytest.mark.parametrize("merge", [extend_by_the_mark, rank_marts.update_rank_changes])
def test_out_of_order_run_does_not_leave_closed_rank_changes_current(
    spark, warehouse, merge
):
    for minutes, coin_ranks in [
        (0, (1, 1)),
        (30, (2, 2)),
        (90, (2, 3)),
        (60, (3, 3)),
        (120, (4, 3)),
    ]:
        quotes = [
            quote(coin, at(), market_cap_rank=rank)
            for coin, rank in zip("ab", coin_ranks)
        ]
        snapshots.advance_snapshot(
            warehouse,
            staging.latest_markets(make_df(spark, MARKET_LOG, quotes)),
            at(minutes),
        )
        warehouse.publish(*merge(warehouse))
    rebuilt_df = ranks.build_rank_changes(warehouse.read(RANK_SNAPSHOT))
    assert_same_rows(
        warehouse.read(RANK_CHANGE_MART).filter("is_current"),
        rebuilt_df.filter("is_current"),
    )


def test_mart_stays_in_sync_when_latest_snapshot_versions_are_closed(spark, warehouse):
    stale_open = [version("a", 1, at(0)), version("a", 2, at(10), at(20))]
    future_dated = [version("b", 1, at(0)), version("b", 2, at(500), at(days=-40))]
    other_versions = [
        version("c", 7, at(0), at(5)),
        version(None, 1, at(0)),
        version(None, 2, at(1)),
    ]
    append(warehouse, RANK_SNAPSHOT, stale_open + future_dated + other_versions)
    warehouse.publish(*rank_marts.update_rank_changes(warehouse))
    log_df = make_df(
        spark, MARKET_LOG, [quote(coin, at(), market_cap_rank=9) for coin in "abc"]
    )
    snapshots.advance_snapshot(warehouse, staging.latest_markets(log_df), at(60))
    warehouse.publish(*rank_marts.update_rank_changes(warehouse))

    mart_df = warehouse.read(RANK_CHANGE_MART)
    assert_same_rows(
        mart_df.filter("current_rank = 9").select("coin_id", "previous_rank"),
        [("a", 2), ("c", 7)],
    )
    assert_same_rows(mart_df, ranks.build_rank_changes(warehouse.read(RANK_SNAPSHOT)))


def test_snapshot_repair_and_quarantine_are_idempotent_and_keep_mart_in_sync(warehouse):
    intervals = [(0, None), (10, 25), (15, 15), (20, 22), (30, 40)]
    versions = [
        version("a", start, at(start), end and at(end)) for start, end in intervals
    ]
    append(warehouse, RANK_SNAPSHOT, [*versions, version(None, 1, at())])
    expected_ends = [at(10), at(20), at(22), at(40)]
    for repairs in (["closed", "shortened", None, None], [None] * 4):
        assert_same_rows(
            snapshots.repair_snapshot(warehouse).select("valid_to", "repair"),
            zip(expected_ends, repairs),
        )
        assert_same_rows(
            warehouse.read(RANK_SNAPSHOT).select("valid_to"), zip(expected_ends)
        )
        assert_same_rows(
            warehouse.read(BAD_VERSIONS).select("reason"),
            [("null_key",), ("empty_period",)],
        )
        assert_same_rows(
            warehouse.read(RANK_CHANGE_MART),
            ranks.build_rank_changes(warehouse.read(RANK_SNAPSHOT)),
        )


def test_table_and_view_ignore_files_added_to_external_folder_after_registration(
    warehouse, tmp_path
):
    folder = write_landing_file(
        tmp_path / "50% adopted", MARKET_LOG, [quote("a", at(), current_price=1)]
    )
    warehouse.create(*RAW_TABLES, adopting={MARKET_LOG: table_path(folder, MARKET_LOG)})
    latest_rows.remember_latest_rows(warehouse)
    write_landing_file(
        tmp_path / "50% adopted", MARKET_LOG, [quote("a", at(5), current_price=2)]
    )
    assert to_tuples(warehouse.read(MARKET_LOG).select("current_price")) == [(1,)]
    assert to_tuples(
        marts.publish_warehouse_views(warehouse).coins.select("price_usd")
    ) == [(1,)]


def test_snapshot_updated_after_each_load_matches_full_rebuild(spark, warehouse):
    rng = random.Random(0)
    for run in range(5):
        polled_coins = rng.sample(range(30), 20)
        choices = {
            "market_cap_rank": [None, 1, 1],
            "current_price": [None, 2, 2, 2],
            "name": ["x", "y"],
        }
        quotes = [
            quote(
                str(coin),
                at(run),
                **{c: rng.choice(values) for c, values in choices.items()},
            )
            for coin in polled_coins
        ]
        append(warehouse, MARKET_LOG, quotes)
        snapshots.advance_snapshot(
            warehouse, staging.latest_markets(warehouse.read(MARKET_LOG)), at(run)
        )
    incremental_df = warehouse.read(RANK_SNAPSHOT)
    snapshots.rebuild_snapshot(warehouse)
    assert_same_rows(incremental_df, warehouse.read(RANK_SNAPSHOT))
    assert find_snapshot_violations(incremental_df).isEmpty()


def test_incremental_history_skips_late_arriving_rows_until_repaired(spark, warehouse):
    def run_incremental_load():
        views = marts.publish_warehouse_views(warehouse)
        warehouse.publish(
            marts.extend_price_history(warehouse, views.metrics, views.coins)
        )
        return views

    warehouse.create(*RAW_TABLES)
    run_incremental_load()
    upsert(
        warehouse,
        prices("a", [100, 110, 99, 120, 120, 0, 60])
        + prices("gone", [5])
        + prices("same", [1, 2]),
    )
    run_incremental_load()
    updates = (
        prices("a", [90], first_day=7)
        + prices("late", [1] * 7)
        + prices("gone", [None])
    )
    upsert(warehouse, updates)
    run_incremental_load()
    views = run_incremental_load()

    mart_df = warehouse.read(HISTORY_MART)
    assert_same_rows(
        mart_df.groupBy("coin_id").count(), [("a", 8), ("gone", 1), ("same", 2)]
    )
    recent_df = mart_df.filter(f"price_date >= '{day(6)}'").select(
        "price_7d_avg", "price_rank_desc", "pct_from_90d_high"
    )
    assert_same_rows(recent_df, [(87.0, 6, -50.0), (85.57, 6, 0.0)])

    for _ in range(2):
        warehouse.publish(
            marts.repair_price_history(
                warehouse, views.coins, make_df(spark, PRICE_HISTORY, updates)
            )
        )
        assert_same_rows(
            warehouse.read(HISTORY_MART),
            history.build_price_history(views.metrics, views.coins),
        )


def test_single_day_performance_backfill_overwrites_only_its_partition(warehouse):
    append(
        warehouse,
        MARKET_LOG,
        [quote("a", at(), market_cap=10), quote("a", at(days=2), market_cap=30)],
    )
    append(warehouse, GLOBAL_LOG, [{"extracted_at": at(), "total_market_cap_usd": 100}])
    marts.backfill_daily_performance(warehouse)
    before = folders(warehouse, DAILY_PERFORMANCE)

    append(
        warehouse,
        MARKET_LOG,
        [
            quote("a", at(days=1), market_cap=20),
            quote("a", at(5, days=2), market_cap=99),
        ],
    )
    marts.backfill_daily_performance(warehouse, at(days=1).date(), at(days=1).date())
    dominance_df = (
        warehouse.read(DAILY_PERFORMANCE)
        .orderBy("as_of_date")
        .select("coin_market_dominance_pct")
    )
    assert to_tuples(dominance_df) == [(10.0,), (20.0,), (30.0,)]
    after = folders(warehouse, DAILY_PERFORMANCE)
    assert [
        partition for partition in after if after[partition] != before[partition]
    ] == ["2024-03-11"]


def test_market_log_compaction_is_idempotent(warehouse):
    duplicates = [quote("a", at(days=n), last_updated=at()) for n in (1, 0, 0)]
    append(
        warehouse,
        MARKET_LOG,
        duplicates + [quote("a", at(days=1))] * 2 + [quote("a", at(days=1), ath=1)],
    )
    maintenance.compact_market_log(warehouse)
    compacted_df = warehouse.read(COMPACT_MARKET_LOG)
    assert_same_rows(
        compacted_df.select("extracted_at", "copies"),
        [(at(), 3), (at(days=1), 2), (at(days=1), 1)],
    )
    assert sorted(folders(warehouse, COMPACT_MARKET_LOG)) == [
        "2024-03-10",
        "2024-03-11",
    ]
    assert_same_rows(maintenance.distinct_quotes(compacted_df), compacted_df)


def test_union_of_clean_and_quarantined_quotes_equals_market_log(warehouse):
    valid = quote("a", at(), symbol="", current_price=2, market_cap_rank=1)
    append(
        warehouse,
        MARKET_LOG,
        [
            valid,
            valid,
            valid | {"current_price": 0, "low_24h": 1},
            valid | {"id": None},
        ],
    )
    maintenance.quarantine_invalid_quotes(warehouse)
    quarantined_df = warehouse.read(BAD_QUOTES)
    assert_same_rows(
        quarantined_df.select("reasons"),
        [("price_not_positive,price_outside_range",), ("null_id",)],
    )
    assert_same_rows(
        warehouse.read(CLEAN_QUOTES).union(quarantined_df.drop("reasons")),
        warehouse.read(MARKET_LOG),
    )


def test_folder_compaction_merges_only_fragmented_partitions(warehouse):
    for days in (0, 0, 0, 1, 1):
        append(warehouse, MARKET_LOG, [quote("a", at(days=days))])
    before_df = warehouse.read(MARKET_LOG)
    maintenance.compact_small_folders(warehouse, MARKET_LOG, max_folders=2)
    assert sorted(warehouse.open(MARKET_LOG).folders.values()) == [
        "2024-03-10",
        "2024-03-11",
        "2024-03-11",
    ]
    assert_same_rows(warehouse.read(MARKET_LOG), before_df)
