"""Test feed validation and flattening. All responses, valid or malformed, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from marketlens.quality.drift import profile_payload_keys
from marketlens.sources import feeds
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import at, day, make_df, global_body, market_element, millis, response


def validate_bodies(spark, feed, bodies):
    extra_fields = {"coin_id": "a"} if feed is feeds.CHART else {}
    return feeds.validate(
        feed,
        make_df(
            spark,
            feed.landing,
            [response(n, b, **extra_fields) for n, b in enumerate(bodies)],
        ),
    )


def assert_reasons(spark, feed, bodies_by_reason):
    cases = [
        (body, reason) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    reasons = dict(
        to_tuples(
            validate_bodies(spark, feed, [body for body, _ in cases]).select(
                "response_id", "reason"
            )
        )
    )
    assert [
        (body, reasons[response_id]) for response_id, (body, _) in enumerate(cases)
    ] == cases


def make_page_with_raw_json(key: str, raw_json: str) -> str:
    """Build a single-coin page with ``raw_json`` inserted verbatim as the value of ``key``."""
    return json.dumps([market_element("a") | {key: "@"}]).replace('"@"', raw_json)


def chart(prices=(), caps=(), volumes=()) -> dict:
    return {"prices": prices, "market_caps": caps, "total_volumes": volumes}


def test_markets_rejection_reasons(spark):
    page = json.dumps([market_element("a")])
    assert_reasons(
        spark,
        feeds.MARKETS,
        {
            None: [
                "[]",
                f" \n{page}\n",
                [market_element(None, None, None)],
                [market_element("a", roi={"id": [1]}, ID=5)],
                make_page_with_raw_json("current_price", "9999999999.9999999999994"),
                make_page_with_raw_json("current_price", '"n/a", "current_price": 3'),
            ],
            "malformed_json": [
                *(None, "", "  ", "<html>", "1,2"),
                *(
                    page[:-1],
                    page + "]",
                    page + page,
                    page + " x",
                    page + ",1]",
                    page.replace('"', "'"),
                ),
                make_page_with_raw_json("ath", "NaN"),
                make_page_with_raw_json("ath", "01"),
            ],
            "bad_content": [
                *("null", "7", '"text"', "[null]", "[1]", "[[]]", "[{}]"),
                market_element("a"),
                page.replace('"ath"', '"ATH"'),
                [market_element("a"), market_element("b", price="n/a")],
                *(
                    make_page_with_raw_json("current_price", text)
                    for text in ('"12"', "true", "[1]", "1e10", "1e400")
                ),
                make_page_with_raw_json("current_price", "9999999999.9999999999995"),
                make_page_with_raw_json("market_cap_rank", "2147483648"),
                *(
                    make_page_with_raw_json("name", text)
                    for text in ("5", "{}", "false")
                ),
                *(
                    make_page_with_raw_json("ath_date", text)
                    for text in (
                        '"soon"',
                        '""',
                        '"2024"',
                        '"2024-02-30T00:00:00Z"',
                        "17",
                    )
                ),
            ],
        },
    )


def test_http_error_rejects_valid_body_and_preserves_payload(spark):
    page = json.dumps([market_element("a")])
    responses = [response(1, page, 429), response(2, None, None), response(3, page)]
    responses_df = make_df(spark, feeds.MARKETS.landing, responses)
    validated_df = feeds.validate(feeds.MARKETS, responses_df)
    assert_same_rows(
        feeds.rejected(validated_df),
        [
            ("markets", 1, None, at(1), 429, page, "http_error"),
            ("markets", 2, None, at(2), None, None, "http_error"),
        ],
    )
    assert to_tuples(feeds.log_rows(validated_df).select("id", "extracted_at")) == [
        ("a", at(3))
    ]


def test_market_values_are_parsed_exactly(spark):
    cases = [
        ("current_price", "1.2345e-9", Decimal("0.000000001235")),
        ("price_change_24h", "-0.0000000000005", Decimal("-0.000000000001")),
        (
            "market_cap",
            "123456789012345678.00004999999999999999",
            Decimal("123456789012345678"),
        ),
        ("total_supply", "8.41e21", Decimal("8410000000000000000000")),
        ("market_cap_rank", "7.0", 7),
        ("name", r'" é\t\"🚀 "', ' é\t"🚀 '),
        ("symbol", '""', ""),
        (
            "ath_date",
            '"2024-03-10T02:30:00.250Z"',
            at(150) + timedelta(milliseconds=250),
        ),
        ("last_updated", '"2024-03-10T02:30:00+05:00"', at(150)),
    ]
    parsed_df = feeds.log_rows(
        validate_bodies(
            spark,
            feeds.MARKETS,
            [make_page_with_raw_json(key, text) for key, text, _ in cases],
        )
    )
    rows = parsed_df.orderBy("extracted_at").toArrow().to_pylist()
    assert [row[key] for row, (key, _, _) in zip(rows, cases)] == [
        value for _, _, value in cases
    ]


def test_global_rejection_reasons_and_parsed_values(spark):
    assert_reasons(
        spark,
        feeds.GLOBAL,
        {
            None: [
                global_body(),
                global_body(None),
                global_body(total_volume={"usd": 1, "eur": "n/a"}),
            ],
            "malformed_json": [
                json.dumps(global_body())[:-1],
                json.dumps(global_body()) + "}",
            ],
            "bad_content": [
                *("null", {"data": None}, global_body()["data"], [global_body()]),
                *(
                    global_body("n/a"),
                    global_body(1e18),
                    global_body(total_volume=None),
                ),
                global_body(total_volume={"USD": 1}),
            ],
        },
    )
    parsed_df = feeds.log_rows(
        validate_bodies(spark, feeds.GLOBAL, [global_body(12.00005)])
    )
    assert to_tuples(parsed_df) == [
        (
            3,
            Decimal("12.0001"),
            50,
            Decimal("40.5"),
            Decimal("10.25"),
            Decimal("-1.5"),
            at(0),
        )
    ]


def test_chart_rejection_reasons(spark):
    assert_reasons(
        spark,
        feeds.CHART,
        {
            None: [
                chart(),
                chart([[0, None]]),
                chart([[-1, 1]], [[5, 1e17]]) | {"unreadable": "extra"},
            ],
            "bad_content": [
                *(
                    {"prices": [], "market_caps": []},
                    chart(caps=None),
                    chart(volumes={}),
                    [chart()],
                ),
                *(
                    chart([point])
                    for point in (
                        [],
                        [0],
                        [0, 1, 2],
                        5,
                        None,
                        [None, 1],
                        ["0", 1],
                        [0, "1"],
                        [0, 1e10],
                    )
                ),
                *(
                    chart([[1e20, 1]]),
                    chart(caps=[[0, 1e18]]),
                    chart(volumes=[[0, 1], [1]]),
                ),
                *(chart(caps=[[0, 1], [1, value]]) for value in (1e40, True, [1], {})),
            ],
        },
    )


def test_chart_points_align_on_millisecond_timestamps(spark):
    body = chart(
        prices=[[millis(0), 1], [millis(1), 2], [millis(1, 750), 3]],
        caps=[[millis(0), 9], [millis(0), 10], [millis(1), 20]],
        volumes=[[millis(1, 750), 7], [millis(0), 5], [millis(2), 9]],
    )
    points_df = feeds.chart_points(validate_bodies(spark, feeds.CHART, [body]))
    assert to_tuples(
        points_df.select(
            "position", "price_date", "price_usd", "market_cap_usd", "volume_usd"
        )
    ) == [
        (1, day(0), 1, 10, 5),
        (2, day(1), 2, 20, None),
        (3, day(1), 3, None, 7),
    ]


def test_chart_points_match_dictionary_lookups(spark):
    rng = random.Random(0)

    def make_series() -> list:
        return [
            [rng.randrange(-5, 15), rng.choice([None, *range(50)])]
            for _ in range(rng.randrange(30))
        ]

    bodies = [chart(make_series(), make_series(), make_series()) for _ in range(60)]
    expected = []
    for response_id, body in enumerate(bodies):
        price, cap, volume = map(dict, body.values())
        for position, ms in enumerate(price, 1):
            ts = datetime(1970, 1, 1) + timedelta(milliseconds=ms)
            expected.append(
                (
                    response_id,
                    position,
                    "a",
                    ts,
                    ts.date(),
                    price[ms],
                    cap.get(ms),
                    volume.get(ms),
                )
            )
    assert_same_rows(
        feeds.chart_points(validate_bodies(spark, feeds.CHART, bodies)).drop(
            "extracted_at"
        ),
        expected,
    )


def test_key_profile_counts_duplicate_key_once_using_last_value(spark):
    bodies = [
        '[{"a": 1, "a": null, "A": {"b": 1}}, {}]',
        '[{"a": "null", "": 2}]',
        '[{"a": 1}, null]',
        '[{"a": 1}] x',
    ]
    responses = [response(n, body) for n, body in enumerate(bodies)] + [
        response(9, '[{"a": 1}]', 500)
    ]
    assert_same_rows(
        profile_payload_keys(make_df(spark, feeds.MARKETS.landing, responses)),
        [
            ("a", 2, 1, 1, at(0), at(1)),
            ("A", 1, 0, 2, at(0), at(0)),
            ("", 1, 0, 2, at(1), at(1)),
        ],
    )
