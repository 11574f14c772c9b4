"""Test the physical plan properties that the queries rely on at scale."""

import re
from datetime import timedelta
from functools import partial
from itertools import count, takewhile

import pytest

from marketlens.catalog import discover_queries
from marketlens.learning.suspects import compare_quotes
from marketlens.operators.asof import join_as_of
from marketlens.operators.sequences import collapse_runs, with_neighbours
from marketlens.sources.folder import read_table
from marketlens.tables import MARKET_LOG, PRICE_HISTORY

QUERIES = discover_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("models|reports|analytics", query.__module__)
]
SINGLE_SHUFFLE_QUERIES = [
    "latest_markets",
    "rolling_metrics",
    "fill_price_gaps",
    "trailing_90d_high",
    "return_volatility",
    "max_drawdown",
    "average_crossovers",
    "exponential_averages",
    "return_outliers",
    "replay_daily_increments",
    "price_trend_fit",
]
HOT_KEY_QUERIES = [
    "rank_spells",
    "coin_label_changes",
    "quote_freshness",
    "snapshot_integrity",
    "open_rank_changes",
]
CROSS_COIN_QUERIES = ["market_breadth", "market_concentration", "monthly_performance"]


@pytest.fixture(scope="module")
def plan(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(name: str) -> str:
        return (
            QUERIES[name](session, str(data_root / "sf0.001"))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    return get_physical_plan


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cross_joins_or_row_at_a_time_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan(name)
    )


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_per_coin_queries_shuffle_once(plan, name):
    assert plan(name).count("Exchange ") == 1


@pytest.mark.parametrize("name", HOT_KEY_QUERIES)
def test_no_window_is_partitioned_by_coin_alone(plan, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan(name)
    )
    partition_keys = [
        set(re.findall(r"(\w+)#\d+L?(?:,|$)", window)) for window in windows
    ]
    assert partition_keys and all(
        columns & {"_slice", "_at_end", "extracted_at"} for columns in partition_keys
    )


@pytest.mark.parametrize(
    "along",
    [
        partial(with_neighbours, previous={"before": "id"}),
        partial(collapse_runs, tracked=["id"]),
    ],
)
def test_only_slice_boundary_rows_are_shuffled_twice(spark, along):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    time_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS time"
    result_df = along(
        session.range(600).selectExpr("id", "id % 2 AS coin", time_expr), "coin", "time"
    )
    assert len(result_df.collect()) == 600
    nodes = takewhile(
        bool, map(result_df._jdf.queryExecution().executedPlan().apply, count())
    )
    shuffle_metrics = [
        node.metrics().apply("shuffleRecordsWritten")
        for node in nodes
        if node.nodeName() == "Exchange"
    ]
    assert sorted(metric.value() for metric in shuffle_metrics) == [40, 600]


@pytest.mark.parametrize("name", ["rank_spells", "coin_label_changes"])
def test_deduplication_reuses_time_slice_shuffle(spark, data_root, name):
    runs_df = QUERIES[name](spark, str(data_root / "sf0.01"))
    runs_df.collect()
    final_plan = (
        runs_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("- Exchange ") == 2 and final_plan.count("FileScan") == 1


def test_as_of_join_distributes_skewed_slice_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    events_df = session.range(8000).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-01-01 00:01:00' AS e"
    )
    readings_df = session.sql("SELECT TIMESTAMP_NTZ '2024-01-01 00:00:00' AS r")
    joined_df = join_as_of(
        events_df, readings_df, "e", "r", timedelta(hours=1), broadcast_rows=0
    )
    task_counts = (
        joined_df.selectExpr("spark_partition_id() AS task", "r")
        .groupBy("task")
        .agg({"r": "count"})
        .collect()
    )
    assert (
        sum(matched for _, matched in task_counts) == 8000
        and max(matched for _, matched in task_counts) < 2000
    )


@pytest.mark.parametrize("name", CROSS_COIN_QUERIES)
def test_cross_coin_queries_partition_by_date_and_value_band(plan, name):
    assert re.search(
        r"hashpartitioning\((price_date|month_start)#\d+, _band", plan(name)
    )


def test_latest_markets_applies_partial_group_limit_before_shuffle(plan):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plan("latest_markets"),
    )


def test_coin_name_lookup_prunes_unused_columns(plan):
    columns = "id:string,symbol:string,name:string,last_updated:timestamp_ntz,extracted_at:timestamp_ntz"
    assert f"ReadSchema: struct<{columns}>" in plan("coins_with_history")


def test_coins_with_history_reuses_exchange(spark, data_root):
    coins_df = QUERIES["coins_with_history"](spark, str(data_root / "sf0.001"))
    coins_df.collect()
    final_plan = (
        coins_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 2 and "ReusedExchange" in final_plan


def test_quotes_join_price_history_on_salted_key(spark, data_root):
    input_dfs = (
        read_table(spark, str(data_root / "sf0.001"), table)
        for table in (MARKET_LOG, PRICE_HISTORY)
    )
    plan = compare_quotes(*input_dfs)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join \[coin_id#\d+, price_date#\d+, _salt", plan)


def test_filters_are_pushed_down_through_windows(plan):
    assert "EqualTo(coin_id," in plan("selected_coin_series")
    assert "GreaterThanOrEqual(price_date," in plan("leader_correlations")


def test_payload_is_parsed_once_per_parser(plan):
    plan_text = plan("flatten_chart_points")
    assert (
        plan_text.count("parseJson") == plan_text.count("from_json") == 1
        and "hashpartitioning" not in plan_text
    )
