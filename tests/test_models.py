"""Test models against hand-computed expected values."""

from marketlens.models import history, performance, staging
from marketlens.models.views import ALL_VIEWS, publish_views
from marketlens.tables import GLOBAL_LOG, MARKET_LOG, PRICE_HISTORY
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import at, make_df, prices, quote

_MEASURES = (
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "ath",
)
TWO_POLLS = [
    quote(coin, at(30 * poll), **dict(zip(_MEASURES, measures)))
    for coin, poll, *measures in [
        ("alpha", 1, 90, 900, 2, 40, 95, 85, 200),
        ("gamma", 1, 3, 950, 1, 100, 3.125, 3, 9),
        ("alpha", 2, 100, 1000, 1, 50, 110, 90, 200),
        ("beta", 2, 0.004, 0, 2, 5, 0.004, 0, 0),
    ]
]
TWO_TOTALS = [
    {"total_market_cap_usd": 2000, "extracted_at": at(30)},
    {"total_market_cap_usd": 3000, "extracted_at": at(60)},
]


def test_rolling_metrics_with_tied_peak_and_zero_price(spark):
    price_rows = prices("alpha", [100, 110, 99, 120, 120, 0, 60, 90])
    rows = [row | {"volume_usd": 10 * n} for n, row in enumerate(price_rows, 1)]
    coins_df = staging.latest_markets(make_df(spark, MARKET_LOG, TWO_POLLS))
    mart_df = history.build_price_history(
        history.rolling_metrics(make_df(spark, PRICE_HISTORY, rows)), coins_df
    )
    assert to_tuples(mart_df.orderBy("price_date").select(mart_df.columns[7:])) == [
        (None, 100.0, 100.0, None, None, 10.0, 4, False, -16.67, 50.0),
        (10.0, 105.0, 105.0, 7.07, 7.07, 15.0, 3, False, -8.33, 55.0),
        (-10.0, 103.0, 103.0, 6.08, 6.08, 20.0, 5, False, -17.5, 49.5),
        (21.2121, 107.25, 107.25, 9.84, 9.84, 25.0, 1, True, 0.0, 60.0),
        (0.0, 109.8, 109.8, 10.26, 10.26, 30.0, 1, True, 0.0, 60.0),
        (-100.0, 91.5, 91.5, 45.75, 45.75, 35.0, 8, False, -100.0, 0.0),
        (None, 87.0, 87.0, 43.43, 43.43, 40.0, 7, False, -50.0, 30.0),
        (50.0, 85.57, 87.38, 43.1, 40.22, 50.0, 6, False, -25.0, 45.0),
    ]


def test_window_frames_are_row_based_and_low_prices_need_more_decimal_places(spark):
    prices_df = staging.clean_price_history(
        make_df(spark, PRICE_HISTORY, prices("a", [0.001, None, *[...] * 40, 0.002]))
    )
    columns = ("daily_return_pct", "price_7d_avg", "volume_7d_avg")
    assert_same_rows(
        history.rolling_metrics(prices_df).select(*columns),
        [(None, 0.0, None), (100.0, 0.0, None)],
    )
    assert_same_rows(
        history.rolling_metrics(prices_df, places=4).select("price_7d_avg"),
        [(0.001,), (0.0015,)],
    )


def test_performance_retains_coins_missing_from_latest_poll_and_handles_zero_divisors(
    spark,
):
    analysis_df = performance.price_analysis(
        staging.latest_markets(make_df(spark, MARKET_LOG, TWO_POLLS))
    )
    mart_df = performance.build_coin_performance(
        analysis_df, staging.latest_global(make_df(spark, GLOBAL_LOG, TWO_TOTALS))
    )
    ratio_columns = [column for column, dtype in mart_df.dtypes if dtype == "double"]
    assert_same_rows(
        mart_df.select("coin_id", "market_cap_rank", *ratio_columns),
        [
            ("alpha", 1, 20.0, 22.22, 50.0, 0.05, 33.3333),
            ("gamma", 1, 0.13, 4.17, 33.33, 0.1053, 31.6667),
            ("beta", 2, 0.0, None, None, None, 0.0),
        ],
    )
    assert performance.build_coin_performance(
        analysis_df, staging.latest_global(make_df(spark, GLOBAL_LOG, []))
    ).isEmpty()


def test_latest_markets_orders_by_extraction_time_and_breaks_ties_nulls_first(spark):
    quotes = [
        quote("late", at(1), last_updated=at(1), current_price=1),
        quote("late", at(2), last_updated=at(0), current_price=2),
        quote("tied", at(1), symbol="z", current_price=3),
        quote("tied", at(1), symbol=None, current_price=4),
        quote(None, at(1), current_price=5),
        quote(None, at(1), current_price=6),
    ]
    latest_df = staging.latest_markets(
        make_df(spark, MARKET_LOG, quotes), ["coin_id", "price_usd"]
    )
    assert_same_rows(latest_df, [("late", 2), ("tied", 4), (None, 6)])


def test_views_can_be_queried_by_name(spark):
    rows_by_table = {
        MARKET_LOG: TWO_POLLS,
        GLOBAL_LOG: TWO_TOTALS,
        PRICE_HISTORY: prices("a", [1, None, 2]),
    }
    publish_views(
        *(make_df(spark, table, rows) for table, rows in rows_by_table.items())
    )
    assert [
        spark.sql(f"SELECT count(*) FROM {view.name}").first()[0] for view in ALL_VIEWS
    ] == [3, 1, 2, 3, 2]
