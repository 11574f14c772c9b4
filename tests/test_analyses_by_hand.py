"""Test analyses against hand-computed results covering ties, nulls and boundaries. All data is synthetic."""

import math
from decimal import Decimal

from marketlens.analytics import labels, market, polls, series, standings
from marketlens.learning.trend import fit_price_trends
from marketlens.tables import MARKET_LOG, PRICE_HISTORY, RANK_SNAPSHOT
from tests.comparing import assert_same_rows
from tests.rows import MICROSECOND, at, day, make_df, prices, quote, version

LN2 = math.log(2)


def history(spark, *coin_histories):
    return make_df(
        spark, PRICE_HISTORY, [row for rows in coin_histories for row in rows]
    )


def make_market_cap_rows(market_caps, on_day=0):
    return [
        prices(f"c{n:02d}", [None], on_day, market_cap_usd=cap)[0]
        for n, cap in enumerate(market_caps)
    ]


def test_forward_fills_gaps_between_first_and_last_price(spark):
    sparse_rows = prices("a", [None, 0, None, ..., 0, None], volume_usd=7)
    filled_df = series.forward_fill_prices(
        history(spark, sparse_rows, prices("b", [None]))
    )
    assert_same_rows(
        filled_df.drop("coin_id"),
        [
            (day(1), 0, 7, day(1), False),
            (day(2), 0, None, day(1), True),
            (day(3), 0, None, day(1), True),
            (day(4), 0, 7, day(4), False),
        ],
    )


def test_rolling_high_expires_after_90_days(spark):
    history_df = history(
        spark,
        prices("a", [8, None]),
        prices("a", [2, 2], first_day=89),
        prices("zero", [0]),
    )
    assert_same_rows(
        series.compute_rolling_high_low(history_df),
        [
            ("a", day(0), 8, 8, 8, day(0), True, 0.0),
            ("a", day(89), 2, 8, 2, day(0), False, -75.0),
            ("a", day(90), 2, 2, 2, day(90), True, 0.0),
            ("zero", day(0), 0, 0, 0, day(0), True, None),
        ],
    )


def test_volatility_uses_calendar_days_and_excludes_returns_across_gaps(spark):
    history_df = history(spark, prices("a", [1, 2, 4, None, 5, 0, ..., 8, 4]))
    assert_same_rows(
        series.return_volatility(history_df).drop("coin_id"),
        [
            (day(1), 100.0, 1, 1, None, None),
            (day(2), 100.0, 2, 2, 0.0, 0.0),
            (day(8), -50.0, 2, 3, 150 / math.sqrt(2), 150 / math.sqrt(3)),
        ],
    )


def test_max_drawdown_breaks_ties_by_earliest_trough_and_latest_peak(spark):
    tied_drawdown_rows = prices("a", [10, 10, None, 5, 0, 10, 5])
    history_df = history(
        spark, tied_drawdown_rows, prices("up", [1, 1, 2]), prices("down", [4, 1, 3.99])
    )
    assert_same_rows(
        series.max_drawdown(history_df),
        [
            ("a", -50.0, day(1), day(3), day(5)),
            ("up", 0.0, None, None, None),
            ("down", -75.0, day(0), day(1), None),
        ],
    )


def test_crossovers_ignore_equal_averages_and_initial_state(spark):
    history_df = history(spark, prices("a", [10] * 29 + [None, 17, 3, 3, 24]))
    assert_same_rows(
        series.average_crossovers(history_df),
        [
            ("a", day(32), "below", 3, 9.0, 293 / 30),
            ("a", day(33), "above", 24, 11.0, 307 / 30),
        ],
    )


def test_outliers_require_30_returns_and_nonzero_mad(spark):
    # Fourteen doublings, fifteen halvings and a spike: median log return 0, median absolute deviation (MAD) ln 2.
    volatile_prices = [2, 1] * 15 + [64]
    history_df = history(
        spark,
        prices("a", [*volatile_prices, None]),
        prices("short", volatile_prices[1:]),
        prices("pegged", [1] * 30 + [64]),
    )
    assert_same_rows(
        series.return_outliers(history_df), [("a", day(30), 6 * LN2, LN2, 6 * 0.6745)]
    )


def test_top_movers_break_ties_by_id_and_keep_top_five(spark):
    other_coins = (
        prices("flat", [3, 3]),
        prices("unknown", [None, 9]),
        prices("loser", [4, 1]),
        prices("z", [1, 3]),
    )
    movers_df = market.get_top_movers(
        history(spark, *(prices(coin, [1, 2]) for coin in "abcdB"), *other_coins)
    )
    gainers = [("gainer", rank, coin, 2, 100.0) for rank, coin in enumerate("Babc", 2)]
    expected = [("gainer", 1, "z", 3, 200.0), *gainers, ("loser", 1, "loser", 1, -75.0)]
    assert_same_rows(movers_df.drop("price_date"), expected)


def test_concentration_handles_90_percent_boundary_and_tied_market_caps(spark):
    history_df = history(
        spark,
        make_market_cap_rows([10, 45, 45, None, 0]),
        make_market_cap_rows([4] * 25, on_day=1),
    )
    assert_same_rows(
        market.compute_market_concentration(history_df),
        [
            (day(0), 3, 100.0, "c01", 45.0, 100.0, 2, 0.415),
            (day(1), 25, 100.0, "c00", 4.0, 80.0, 23, 0.04),
        ],
    )


def test_index_selects_top_20_by_previous_day_market_cap(spark):
    constituents = [prices(f"c{n:02d}", [1, 1], market_cap_usd=1) for n in range(19)]
    excluded = prices("tied but last", [1, 9], market_cap_usd=1), prices(
        "no cap", [1, 9, 9]
    )
    history_df = history(
        spark, *constituents, *excluded, prices("large", [1, 2, 1], market_cap_usd=19)
    )
    assert_same_rows(
        market.compute_cap_weighted_index(history_df),
        [(day(1), 20, 50.0, 150.0), (day(2), 1, -50.0, 75.0)],
    )


def test_redistributing_excess_weight_can_cap_next_coin(spark):
    history_df = history(
        spark,
        make_market_cap_rows([80, 4, *[1] * 16, None]),
        make_market_cap_rows([91, *[1] * 9], on_day=1),
    )
    first_day = [(day(0), 0.8, 0.1), (day(0), 0.04, 0.1), *[(day(0), 0.01, 0.05)] * 16]
    second_day = [(day(1), 0.91, 0.1), *[(day(1), 0.01, 0.1)] * 9]
    assert_same_rows(
        market.compute_capped_weights(history_df).drop("coin_id"),
        first_day + second_day,
    )


def test_correlations_require_30_overlapping_days(spark):
    leader_prices = [1, 2] * 15 + [1]
    history_df = history(
        spark,
        prices("leader", leader_prices, market_cap_usd=5),
        prices(
            "tied but last", [4 / price**2 for price in leader_prices], market_cap_usd=5
        ),
        prices("flat", [7] * 31),
        prices("short", [None, *leader_prices[1:]]),
    )
    expected = [
        ("tied but last", "leader", 30, -1.0, -2.0),
        ("flat", "leader", 30, None, 0.0),
    ]
    assert_same_rows(market.leader_correlations(history_df, leaders=1), expected)


def test_tracked_universe_ranks_coins_by_latest_row_per_poll(spark):
    log_rows = [
        quote("b", at(30 - MICROSECOND), market_cap=5, market_cap_rank=9),
        quote("a", at(1), market_cap=5),
        quote("lost", at(1), market_cap=99),
        quote("lost", at(2)),
        quote(None, at(1), market_cap=99),
        quote("third", at(1), market_cap=4),
        quote("b", at(30), market_cap=1),
    ]
    universe_df = polls.get_tracked_universe(
        make_df(spark, MARKET_LOG, log_rows), count=2
    )
    assert_same_rows(
        universe_df,
        [(at(), 1, "a", 5, None), (at(), 2, "b", 5, 9), (at(30), 1, "b", 1, None)],
    )


def test_history_universe_selects_first_five_ids_in_byte_order(spark):
    few_ids = ["a", None, "a"]
    many_ids = ["é", "b", None, " z", "B", "", "a"]
    for ids, expected in [
        (few_ids, ["a", None]),
        (many_ids, ["", " z", "B", "a", "b"]),
    ]:
        log_df = make_df(spark, MARKET_LOG, [quote(coin, at()) for coin in ids])
        assert_same_rows(polls.history_universe(log_df), enumerate(expected, 1))


def test_daily_candles_use_event_time_and_deduplicate_quotes(spark):
    quotes = [
        (0, 3, 9),
        (0, 2, 9),
        (9, 0, 9),
        (9, None, 9),
        (None, 99, 9),
        (1440, 1, None),
    ]
    quotes += [(1440 - MICROSECOND, 2.5, volume) for volume in (None, 4, 6)]
    log_rows = [
        quote("a", at(-n), current_price=price, total_volume=volume)
        | {"last_updated": None if minute is None else at(minute)}
        for n, (minute, price, volume) in enumerate(quotes)
    ]
    assert_same_rows(
        polls.build_daily_candles(make_df(spark, MARKET_LOG, log_rows)),
        [
            ("a", at().date(), 2, 3, 2, Decimal("2.5"), 3, 6),
            ("a", at(days=1).date(), 1, 1, 1, 1, 1, None),
        ],
    )


def test_as_of_join_uses_latest_version_valid_at_midnight(spark):
    first_day = (at().date() - day(0)).days
    versions = [
        version("a", 1, at(days=1), at(days=4)),
        version("a", 2, at(MICROSECOND, days=1), at(days=3)),
    ]
    history_df = history(
        spark,
        prices("a", [5, 5, 5, 5, 5, None], first_day),
        prices("unknown", [5], first_day + 2),
    )
    ranked_df = standings.join_rank_as_of(
        history_df, make_df(spark, RANK_SNAPSHOT, versions)
    )
    expected = [
        ("a", day(first_day + n), rank) for n, rank in enumerate([None, 1, 2, 1, None])
    ]
    expected.append(("unknown", day(first_day + 2), None))
    assert_same_rows(
        ranked_df.select("coin_id", "price_date", "market_cap_rank"), expected
    )


def test_ambiguous_labels_ignore_case_and_surrounding_spaces(spark):
    log_rows = [
        quote("a", at(), symbol="XY", name=" "),
        quote("c", at(), symbol=" xy ", name="", market_cap=5),
        quote("b", at(), symbol="xY", market_cap=5),
        quote("tab", at(), symbol="xy\t", market_cap=9),
        quote("tab", at(-1), symbol="xy", market_cap=9),
        quote(None, at(), symbol="xy", market_cap=9),
    ]
    assert_same_rows(
        labels.find_ambiguous_labels(make_df(spark, MARKET_LOG, log_rows)),
        [("symbol", "xy", 3, "b")],
    )


def test_trend_preserves_date_gaps_and_requires_7_prices_in_90_days(spark):
    history_df = history(
        spark,
        prices("doubling", [1, 2, None, 8, 0, 32, 64, 128, 256]),
        prices("flat", [9, 3, *[...] * 83, *[3] * 6]),
        prices("short", [3, *[...] * 84, *[3] * 6]),
    )
    expected = [
        ("doubling", day(8), 7, LN2, 1.0, 2.0**15),
        ("flat", day(90), 7, 0.0, None, 3.0),
    ]
    assert_same_rows(fit_price_trends(history_df), expected)
