"""Parser for the markets feed: an array with one object per coin."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.functions.json_values import (
    all_elements_match,
    cast_from_wire_type,
    matches_type,
    get_wire_type,
)
from marketlens.tables import MARKET_LOG

# Market log column -> JSON key in a coin object.
JSON_KEYS = {
    column: column for column in MARKET_LOG.columns if column != "extracted_at"
} | {"price_change_pct_24h": "price_change_percentage_24h"}


def read_content(responses: DataFrame) -> DataFrame:
    """Parse one record per coin.

    A response is valid if every coin has every key, each holding a null or a value that fits its column type.
    """
    fields = [
        (column, key, MARKET_LOG.types[column]) for column, key in JSON_KEYS.items()
    ]

    wire_schema = ", ".join(
        f"{key}: {get_wire_type(data_type)}" for _, key, data_type in fields
    )
    field_exprs = ", ".join(
        f"{cast_from_wire_type(f'coin.{key}', data_type)} AS {column}"
        for column, key, data_type in fields
    )
    records_expr = f"transform(from_json(payload, 'array<struct<{wire_schema}>>'), coin -> struct({field_exprs}))"

    variant_schema = ", ".join(f"{key}: variant" for key in JSON_KEYS.values())
    is_valid_coin = " AND ".join(
        matches_type(f"sent.{key}", f"read.{column}", data_type)
        for column, key, data_type in fields
    )
    is_valid_response = all_elements_match(
        f"try_variant_get(document, '$', 'array<struct<{variant_schema}>>')",
        "records",
        is_valid_coin,
    )

    return responses.withColumn("records", expr(records_expr)).withColumn(
        "sound", expr(is_valid_response)
    )
