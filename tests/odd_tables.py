"""Generate small synthetic tables with low-cardinality values, so ties, nulls and duplicates are frequent."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from marketlens import tables
from tests.rows import (
    at,
    day,
    global_body,
    write_landing_file,
    market_element,
    millis,
    response,
)

INPUT_TABLES = (
    *tables.RAW_TABLES,
    tables.RANK_SNAPSHOT,
    tables.PRICE_RECORDS,
    tables.MARKET_PAYLOADS,
    tables.GLOBAL_PAYLOADS,
    tables.CHART_PAYLOADS,
)

_COINS = ["a", "A", " a", "", "b'c", "é", "～", "🚀", *(f"coin-{i}" for i in range(18))]
_LABELS = [None, "", " ", "Ab", "ab ", "AB", "É", "é", "x\t", 'q"t']
_PRICES = [
    None,
    0,
    -1,
    "0.000000000001",
    "0.125",
    1,
    "1.005",
    "1.01",
    "1.1",
    2,
    "2.2",
    "2.675",
    3,
    "3.3",
    "1234.5",
]
_AMOUNTS = [None, 0, "0.0001", 10, 10, 90, "12.345", 250_000_000, 1_350_000_000_000]
_RANKS = [None, 1, 1, 2, 20, 21, 500]


def write_edge_case_tables(
    data_dir: Path, seed: int, unbroken_series: bool = False
) -> None:
    """Write random input tables. ``unbroken_series`` adds three coins priced daily, two with identical prices."""
    rng = random.Random(seed)
    choice = rng.choice
    epsilon = timedelta(microseconds=1)
    base_times = [
        datetime(2023, 12, 1),
        datetime(2024, 1, 16),
        at(),
        at(150),
        at(210),
        datetime(2024, 4, 15),
    ]
    timestamps = [
        base + offset
        for base in base_times
        for offset in (-epsilon, timedelta(), epsilon, timedelta(seconds=20))
    ]
    values_by_type = {
        "string": _LABELS,
        "int": _RANKS,
        tables.PRICE: _PRICES,
        tables.TIME: [None, *timestamps],
    }

    def make_row(table: tables.Table, **overrides: object) -> dict:
        values = {
            column: choice(values_by_type.get(dtype, _AMOUNTS))
            for column, dtype in table.types.items()
        }
        return values | {"extracted_at": choice(timestamps)} | overrides

    def add_near_duplicates(table: tables.Table, rows: list[dict]) -> list[dict]:
        columns = rng.choices(table.columns, k=len(rows))
        return rows + [
            choice(rows) | {column: make_row(table)[column]} for column in columns
        ]

    log_coin_ids = [None, *_COINS[:-3], *["a"] * 12]
    log_rows = [
        make_row(tables.MARKET_LOG, id=choice(log_coin_ids)) for _ in range(300)
    ]
    write_landing_file(
        data_dir, tables.MARKET_LOG, add_near_duplicates(tables.MARKET_LOG, log_rows)
    )
    write_landing_file(
        data_dir,
        tables.GLOBAL_LOG,
        add_near_duplicates(
            tables.GLOBAL_LOG, [make_row(tables.GLOBAL_LOG) for _ in range(12)]
        ),
    )

    history_rows = []
    for coin in _COINS:
        price_pool = choice(
            [[None], [1], [1, 2], _PRICES[4:], _PRICES[4:], _PRICES[:3] + _PRICES[4:]]
        )
        days = [n for n in range(choice([0, 0, 60, 103]), 104) if rng.random() < 0.95]
        history_rows += [
            make_row(
                tables.PRICE_HISTORY,
                coin_id=coin,
                price_date=day(n),
                price_usd=choice(price_pool),
            )
            for n in days
        ]
    for coins in [["twin-1", "twin-2"], ["single"]] if unbroken_series else []:
        for n, price in enumerate(rng.choices(_PRICES[4:], k=104)):
            history_rows += [
                make_row(
                    tables.PRICE_HISTORY,
                    coin_id=coin,
                    price_date=day(n),
                    price_usd=price,
                )
                for coin in coins
            ]
    write_landing_file(data_dir, tables.PRICE_HISTORY, history_rows)

    def make_price_record(record_id: int) -> dict:
        key = {
            "coin_id": choice([*_COINS[:6], "new"]),
            "price_date": day(choice([3, 50, 103, 104, 105])),
        }
        return make_row(
            tables.PRICE_RECORDS,
            record_id=record_id,
            price_usd=choice([None, 0, 1, 2, 3]),
            **key,
        )

    write_landing_file(
        data_dir, tables.PRICE_RECORDS, map(make_price_record, range(120))
    )

    versions = [
        make_row(
            tables.RANK_SNAPSHOT,
            coin_id=coin,
            valid_from=start,
            valid_to=choice([None, choice(timestamps)]),
        )
        for coin in [None, *_COINS]
        for start in rng.sample(timestamps, choice([1, 3, 12]))
    ]
    write_landing_file(data_dir, tables.RANK_SNAPSHOT, versions)

    def make_response(response_id: int, body: object, **columns: object) -> dict:
        payload = json.dumps(body)
        invalid_payloads = [None, "", "null", payload[:-1], '{"error": 1}']
        return response(
            response_id,
            choice([payload] * 15 + invalid_payloads),
            choice([200] * 10 + [429, None]),
            choice(timestamps),
            **columns,
        )

    def sample_amount() -> object:
        return choice([None, 0, 1, 2.5, 1.5e-3, 12.00005] * 12 + ["n/a"])

    def make_markets_body() -> list[dict]:
        return [
            market_element(choice(log_coin_ids), choice(_RANKS), sample_amount())
            for _ in range(rng.randrange(5))
        ]

    def make_chart_body() -> dict:
        return {
            series: [
                [millis(choice([3, 103, 104]), choice([0, 90])), sample_amount()]
                for _ in range(rng.randrange(7))
            ]
            for series in ("prices", "market_caps", "total_volumes")
        }

    write_landing_file(
        data_dir,
        tables.MARKET_PAYLOADS,
        [make_response(n, make_markets_body()) for n in range(60)],
    )
    write_landing_file(
        data_dir,
        tables.GLOBAL_PAYLOADS,
        [make_response(n, global_body(sample_amount())) for n in range(20)],
    )
    write_landing_file(
        data_dir,
        tables.CHART_PAYLOADS,
        [
            make_response(n, make_chart_body(), coin_id=choice(_COINS[:4]))
            for n in range(40)
        ],
    )
