"""Parser for the global feed: one object with market totals per currency and market shares per ticker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from marketlens.functions.json_values import (
    cast_from_wire_type,
    matches_type,
    get_wire_type,
)
from marketlens.tables import AMOUNT, GLOBAL_LOG, PRICE

# Payload schema and the JSON path for each global log column.
PAYLOAD_SCHEMA = f"""struct<data: struct<
    active_cryptocurrencies: {get_wire_type("int")},
    total_market_cap: struct<usd: {AMOUNT}>,
    total_volume: struct<usd: {AMOUNT}>,
    market_cap_percentage: struct<btc: {PRICE}, eth: {PRICE}>,
    market_cap_change_percentage_24h_usd: {PRICE}>>"""
JSON_PATHS = {
    "active_cryptocurrencies": "data.active_cryptocurrencies",
    "total_market_cap_usd": "data.total_market_cap.usd",
    "total_volume_usd": "data.total_volume.usd",
    "btc_dominance": "data.market_cap_percentage.btc",
    "eth_dominance": "data.market_cap_percentage.eth",
    "market_cap_change_pct_24h": "data.market_cap_change_percentage_24h_usd",
}


def read_content(responses: DataFrame) -> DataFrame:
    """Parse one record per response.

    A response is valid if every JSON path holds an explicit null or a number that fits its column type.
    """
    field_exprs, type_checks = [], []
    for column, path in JSON_PATHS.items():
        value_expr = cast_from_wire_type(f"body.{path}", GLOBAL_LOG.types[column])
        field_exprs.append(f"{value_expr} AS {column}")
        type_checks.append(
            matches_type(
                f"try_variant_get(document, '$.{path}')",
                value_expr,
                GLOBAL_LOG.types[column],
            )
        )
    parsed_df = responses.withColumn("body", from_json("payload", PAYLOAD_SCHEMA))
    return parsed_df.selectExpr(
        "*",
        f"array(struct({', '.join(field_exprs)})) AS records",
        f"{' AND '.join(type_checks)} AS sound",
    )
