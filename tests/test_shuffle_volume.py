"""Test that shuffle volume scales with the number of changed rows, not with table size. All rows are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from marketlens.models import history, staging
from marketlens.plans import latest_rows, loads, maintenance, marts
from marketlens.sources.folder import table_path
from marketlens.sources.warehouse import Change, Warehouse
from marketlens.tables import (
    HISTORY_MART,
    LATEST_LOGGED_ROWS,
    MARKET_LOG,
    PRICE_HISTORY,
    PRICE_RECORDS,
)
from tests.comparing import assert_same_rows
from tests.rows import (
    make_arrow_table,
    at,
    day,
    make_df,
    write_landing_file,
    prices,
    quote,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse with automatic broadcast joins disabled, so jobs are planned as they are for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(session, str(tmp_path / "warehouse"), buckets=1)


def count_shuffled_rows(job, min_columns: int = 0) -> int:
    """Run ``job`` and count the rows shuffled by its writes, ignoring exchanges narrower than ``min_columns``."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        should_count = (
            node.nodeName() == "Exchange" and node.output().size() >= min_columns
        )
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value() if should_count else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    write_parquet = DataFrameWriter.parquet
    written_dfs = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda self, path: written_dfs.append(self._df)
            or write_parquet(self, path),
        )
        job()
    assert written_dfs
    for df in written_dfs:
        df.collect()
    return sum(
        sum_shuffle_records(df._jdf.queryExecution().executedPlan())
        for df in written_dfs
    )


def store_history(warehouse, rows) -> None:
    warehouse.publish(
        Change(PRICE_HISTORY, make_df(warehouse.spark, PRICE_HISTORY, rows))
    )


def upsert(warehouse, rows) -> None:
    records = [row | {"record_id": record_id} for record_id, row in enumerate(rows)]
    loads.upsert_price_records(
        warehouse, make_df(warehouse.spark, PRICE_RECORDS, records)
    )


def test_purging_adopted_log_does_not_shuffle(warehouse, tmp_path):
    log_rows = [
        quote(coin, at(days=-age))
        for age in (91, 90, 1, 0)
        for coin in ("a", "a", None)
    ]
    warehouse.create(
        MARKET_LOG,
        adopting={
            MARKET_LOG: table_path(
                write_landing_file(tmp_path, MARKET_LOG, log_rows), MARKET_LOG
            )
        },
    )

    assert (
        count_shuffled_rows(lambda: maintenance.purge_expired_rows(warehouse, at()))
        == 0
    )
    assert_same_rows(
        warehouse.read(MARKET_LOG), make_arrow_table(MARKET_LOG, log_rows[3:])
    )
    assert warehouse.open(MARKET_LOG).partitions == {
        "2023-12-11",
        "2024-03-09",
        "2024-03-10",
    }


def test_initial_latest_rows_build_shuffles_one_full_row_per_coin_regardless_of_file_count(
    warehouse, tmp_path
):
    for minutes in range(4):
        write_landing_file(
            tmp_path,
            MARKET_LOG,
            [
                quote(coin, at(minutes), ath=ath)
                for coin in ("a", "b", None)
                for ath in (1, 2)
            ],
        )
    source_path = table_path(
        write_landing_file(tmp_path, MARKET_LOG, [quote("b", None)]), MARKET_LOG
    )
    warehouse.create(MARKET_LOG, adopting={MARKET_LOG: source_path})

    assert (
        count_shuffled_rows(
            lambda: latest_rows.remember_latest_rows(warehouse), len(MARKET_LOG.columns)
        )
        == 3
    )
    expected = [quote("a", at(3), ath=2), quote("b", None), quote(None, at(3), ath=2)]
    assert_same_rows(
        warehouse.read(LATEST_LOGGED_ROWS), make_arrow_table(MARKET_LOG, expected)
    )


def test_upsert_shuffles_only_affected_dates(warehouse):
    store_history(warehouse, prices("a", [1] * 30) + prices("b", [1] * 30))

    assert (
        count_shuffled_rows(lambda: upsert(warehouse, prices("a", [2], first_day=29)))
        <= 5
    )
    expected = prices("a", [1] * 29 + [2]) + prices("b", [1] * 30)
    assert_same_rows(
        warehouse.read(PRICE_HISTORY), make_arrow_table(PRICE_HISTORY, expected)
    )


def test_upsert_shuffles_adopted_history_once(warehouse, tmp_path):
    source_path = table_path(
        write_landing_file(tmp_path, PRICE_HISTORY, prices("a", [1] * 60)),
        PRICE_HISTORY,
    )
    warehouse.create(PRICE_HISTORY, adopting={PRICE_HISTORY: source_path})

    assert count_shuffled_rows(lambda: upsert(warehouse, prices("a", [2]))) <= 64
    assert_same_rows(
        warehouse.read(PRICE_HISTORY),
        make_arrow_table(PRICE_HISTORY, prices("a", [2] + [1] * 59)),
    )


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_upsert_preserves_unmatched_dates_and_matches_null_keys(
    warehouse, monkeypatch, broadcast_ids
):
    def make_null_date_rows(coin, price):
        return prices(coin, [price], price_date=None)

    monkeypatch.setattr("marketlens.operators.merge.MAX_BROADCAST_IDS", broadcast_ids)
    unchanged = (
        2 * prices("c", [1])
        + prices("b", [1])
        + make_null_date_rows("a", 1)
        + make_null_date_rows("c", 1)
    )
    store_history(
        warehouse,
        unchanged
        + prices("a", [1, 1, 1, 1])
        + prices(None, [1, 1])
        + 2 * make_null_date_rows("b", 1),
    )
    upsert(
        warehouse,
        prices("a", [2, ..., 2]) + prices(None, [2]) + make_null_date_rows("b", 2),
    )

    expected = (
        unchanged
        + prices("a", [2, 1, 2, 1])
        + prices(None, [2, 1])
        + make_null_date_rows("b", 2)
    )
    assert_same_rows(
        warehouse.read(PRICE_HISTORY), make_arrow_table(PRICE_HISTORY, expected)
    )


def test_repeated_upserts_do_not_accumulate_small_files(warehouse):
    for i in range(7):
        upsert(warehouse, prices("a", [i], first_day=i))
        assert len(warehouse.read(PRICE_HISTORY).inputFiles()) <= 5
    assert_same_rows(
        warehouse.read(PRICE_HISTORY),
        make_arrow_table(PRICE_HISTORY, prices("a", range(7))),
    )


def test_daily_increment_shuffles_only_history_of_affected_coins(warehouse):
    def extend_history_mart() -> None:
        coins_df = staging.latest_markets(MARKET_LOG.empty(warehouse.spark))
        metrics_df = history.rolling_metrics(warehouse.read(PRICE_HISTORY))
        warehouse.publish(marts.extend_price_history(warehouse, metrics_df, coins_df))

    store_history(
        warehouse,
        prices("idle", [1] * 30) + prices("a", [4], 29) + prices(None, [1], 29),
    )
    extend_history_mart()
    store_history(warehouse, prices("a", [2], 30) + prices(None, [2], 30))

    assert count_shuffled_rows(extend_history_mart) <= 10
    added_df = warehouse.read(HISTORY_MART).filter(f"price_date = '{day(30)}'")
    assert_same_rows(
        added_df.select("coin_id", "price_7d_avg", "price_rank_desc"),
        [("a", 3.0, 2), (None, 1.5, 1)],
    )
