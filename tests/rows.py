"""Build small tables for tests. All coins, prices and responses created by these helpers are synthetic."""

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import markets_feed
from marketlens.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# One microsecond in minutes, for use with ``at``.
MICROSECOND = 1 / 60e6


def at(minutes: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from midnight on 2024-03-10, two hours before DST starts in New York."""
    return datetime(2024, 3, 10) + timedelta(days=days, minutes=minutes)


def day(number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=number)


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of ``table``. Missing columns default to null."""
    rows = list(rows)
    assert all(row.keys() <= table.types.keys() for row in rows)

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if dtype in _ARROW_TYPES:
            return pa.array(values, _ARROW_TYPES[dtype])
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(*map(int, re.findall(r"\d+", dtype))))

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in table.types.items()}
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], **types: str
) -> DataFrame:
    return make_df(
        spark, Table("plain", types), (dict(zip(types, row)) for row in rows)
    )


def write_landing_file(
    data_dir: Path, table: Table, rows: Iterable[dict] | pa.Table
) -> str:
    """Append ``rows`` to the table under ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )
    return str(data_dir)


def quote(coin: str | None, loaded_at: datetime, **columns: object) -> dict:
    """Build a market log row."""
    return {"id": coin, "extracted_at": loaded_at, **columns}


def prices(
    coin: str, values: Sequence, first_day: int = 0, **columns: object
) -> list[dict]:
    """Build a coin's price history rows for consecutive days. Use ``...`` to skip a day."""
    return [
        {
            "coin_id": coin,
            "price_date": day(day_number),
            "price_usd": price,
            "extracted_at": at(),
            **columns,
        }
        for day_number, price in enumerate(values, first_day)
        if price is not ...
    ]


def version(
    coin: str | None,
    rank: int | None,
    start: datetime,
    end: datetime | None = None,
    **columns,
) -> dict:
    """Build a rank snapshot row valid from ``start`` to ``end``."""
    return dict(
        coin_id=coin,
        market_cap_rank=rank,
        extracted_at=start,
        valid_from=start,
        valid_to=end,
        **columns,
    )


def response(
    number: int,
    body: object,
    status: int | None = 200,
    fetched_at: datetime | None = None,
    **columns,
) -> dict:
    """Build a raw API response row. ``body`` is serialized as JSON unless it is a string or None."""
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    return dict(
        response_id=number,
        extracted_at=fetched_at or at(number),
        http_status=status,
        payload=payload,
        **columns,
    )


def market_element(
    coin: str | None, rank: int | None = 1, price: object = 2.5, **overrides: object
) -> dict:
    """Build a valid element of a markets response."""
    defaults = {"id": coin, "symbol": "sym", "name": f"Coin {coin}", "market_cap": 1000}
    return (
        dict.fromkeys(markets_feed.JSON_KEYS.values())
        | defaults
        | {"current_price": price, "market_cap_rank": rank}
        | overrides
    )


def global_body(total: object = 4000, **overrides: object) -> dict:
    """Build a valid global market response body."""
    data = {
        "active_cryptocurrencies": 3,
        "total_market_cap": {"usd": total},
        "total_volume": {"usd": 50},
        "market_cap_percentage": {"btc": 40.5, "eth": 10.25},
        "market_cap_change_percentage_24h_usd": -1.5,
    }
    return {"data": data | overrides}


def millis(day_number: int, minutes: int = 0) -> int:
    """Return a chart timestamp in epoch milliseconds."""
    return ((day(day_number) - date(1970, 1, 1)).days * 1440 + minutes) * 60_000
