"""Test column expressions against Python's exact fractions, decimals and format specifications."""

import random
import statistics
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest

from marketlens.functions import display, numeric, times
from marketlens.models.history import rolling_metrics
from marketlens.tables import PRICE, PRICE_HISTORY, TIME
from tests.comparing import to_tuples
from tests.rows import at, make_df, make_df_from_tuples, prices


def round_half_away_from_zero(value: Fraction | Decimal, places: int) -> float:
    scaled = Fraction(value) * 10**places
    return (1 if scaled >= 0 else -1) * int(abs(scaled) + Fraction(1, 2)) / 10**places


def test_percentages_round_half_away_from_zero(spark):
    rng = random.Random(0)
    divisors = [Decimal(text) for text in ("0.8", "1.6", "32", "-4", "0.7")]
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 1000, rng.choice(divisors))
        for _ in range(2000)
    ]
    pairs += [
        (Decimal("9999999999.999999999999"), Decimal("1e-12")),
        (Decimal("1e-12"), Decimal(9999999999)),
    ]
    result_df = make_df_from_tuples(spark, pairs, a=PRICE, b=PRICE).select(
        numeric.ratio("a", "b", 4),
        numeric.percent("a", "b", 2),
        numeric.percent_change("a", "b", 4),
    )
    quotients = [Fraction(a) / Fraction(b) for a, b in pairs]
    expected = [
        (
            round_half_away_from_zero(q, 4),
            round_half_away_from_zero(q * 100, 2),
            round_half_away_from_zero(q * 100 - 100, 4),
        )
        for q in quotients
    ]
    assert to_tuples(result_df) == expected


def test_zero_divisors_and_null_operands_return_null(spark):
    df = make_df_from_tuples(
        spark, [(1, 0), (0, 0), (None, 1), (1, None)], a=PRICE, b=PRICE
    )
    assert set(
        to_tuples(
            df.select(numeric.ratio("a", "b", 2), numeric.percent_change("a", "b", 2))
        )
    ) == {(None, None)}


def test_equal_price_ratios_produce_equal_doubles(spark):
    df = make_df_from_tuples(
        spark,
        [("1.1", 1), ("3.3", 3), ("0.77", "0.7"), ("44000", "40000")],
        a=PRICE,
        b=PRICE,
    )
    assert set(
        to_tuples(df.select(numeric.to_price_units("a") / numeric.to_price_units("b")))
    ) == {(1.1,)}


@pytest.mark.parametrize("level", [0, 1, 40_000])
def test_rolling_metrics_match_decimal_rounding(spark, level):
    rng = random.Random(level)
    values = [level + Decimal(rng.randrange(6)) * Decimal("0.005") for _ in range(600)]
    metrics_df = rolling_metrics(make_df(spark, PRICE_HISTORY, prices("a", values)))
    result_df = metrics_df.orderBy("price_date").select("price_7d_avg", "volatility_7d")
    windows = [values[max(0, n - 6) : n + 1] for n in range(len(values))]
    assert any(statistics.stdev(w) * 100 % 1 == Decimal("0.5") for w in windows[1:])
    assert to_tuples(result_df) == [
        (
            round_half_away_from_zero(Fraction(sum(w)) / len(w), 2),
            round_half_away_from_zero(statistics.stdev(w), 2) if len(w) > 1 else None,
        )
        for w in windows
    ]


def test_display_strings_match_python_formatting(spark):
    rng = random.Random(0)
    numbers = [Decimal(n) / 1000 for n in range(-3000, 3000, 5)] + [
        Decimal(n) * 10**7 for n in range(-500, 500, 5)
    ]
    numbers += [
        Decimal(rng.randint(-(10**9), 10**9)).scaleb(-rng.randint(0, 12))
        for _ in range(2000)
    ]
    formatted_df = make_df_from_tuples(
        spark, [(number,) for number in [*numbers, None]], x=PRICE
    ).select(
        display.format_usd("x"),
        display.format_usd_compact("x", "B", 1),
        display.format_usd_compact("x", "T", 2),
        display.format_percent("x", 1),
        display.format_signed_percent("x", 2),
    )
    expected = [
        (
            f"${x:,.2f}",
            f"${x / 1e9:.1f}B",
            f"${x / 1e12:.2f}T",
            f"{x:.1f}%",
            f"{x:+.2f}%",
        )
        for x in map(float, numbers)
    ]
    assert to_tuples(formatted_df) == [*expected, (None,) * 5]


def test_timestamps_in_session_timezone_dst_gap(spark):
    timestamps = [at(149.999), at(150), datetime(1969, 12, 31, 23, 59, 59, 500)]
    result_df = make_df_from_tuples(spark, [(ts,) for ts in timestamps], t=TIME).select(
        times.poll_start("t"),
        times.period_start("t", 60),
        display.format_datetime("t"),
        display.format_date("t"),
    )
    assert to_tuples(result_df) == [
        (at(120), at(120), "2024-03-10 02:29", "2024-03-10"),
        (at(150), at(120), "2024-03-10 02:30", "2024-03-10"),
        (
            datetime(1969, 12, 31, 23, 30),
            datetime(1969, 12, 31, 23),
            "1969-12-31 23:59",
            "1969-12-31",
        ),
    ]


def test_timestamp_literals_are_utc(spark):
    aware_ts = at(210).replace(tzinfo=timezone(timedelta(hours=1)))
    literals_df = spark.range(1).select(
        times.timestamp_ntz_literal(at(150)).alias("a"),
        times.timestamp_ntz_literal(aware_ts).alias("b"),
    )
    assert to_tuples(literals_df) == [(at(150), at(150))]
