"""SQL fragments for strict JSON parsing, usable inside higher-order array functions.

Neither Spark parser is sufficient alone. ``from_json`` parses decimals exactly, but cannot distinguish a missing key
from a null or ``"12"`` from ``12``. A variant can, but stores numbers with exponents as doubles. Values are therefore
parsed with ``from_json`` and validated against a variant parsed from the same text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketlens.tables import TIME

_TEXT_TYPES = ("string", TIME)
_WIRE_TYPES = {TIME: "string", "int": "decimal(10,0)"}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make the session's variant parser keep the last duplicate key, as ``from_json`` does. Jobs call this first."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant ``output_col``, which is null unless the text is exactly one JSON value.

    The parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with its
    own hash as a sentinel, which is parsed as the second element only if there is no trailing content. Objects with
    duplicate keys parse only after ``allow_duplicate_json_keys`` has been called.
    """
    sentinel = f"xxhash64({json_col})"
    wrapped = df.withColumn(
        output_col,
        expr(f"try_parse_json(concat('[', {json_col}, ',', {sentinel}, ']'))"),
    )
    return wrapped.withColumn(
        output_col,
        expr(
            f"if(try_variant_get({output_col}, '$[1]', 'bigint') = {sentinel}, variant_get({output_col}, '$[0]'), NULL)"
        ),
    )


def get_wire_type(column_type: str) -> str:
    """Return the type that ``from_json`` should use to parse values for a column of ``column_type``."""
    return _WIRE_TYPES.get(column_type, column_type)


def cast_from_wire_type(value: str, column_type: str) -> str:
    """Build SQL casting a wire value to ``column_type``, or null on failure. ISO timestamps lose their zone suffix."""
    if column_type == TIME:
        return f"if({value} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}', try_cast({value} AS {TIME}), NULL)"
    return f"try_cast({value} AS {column_type})"


def matches_type(variant: str, value: str, column_type: str) -> str:
    """Build a predicate: ``variant`` is an explicit null, or has the expected JSON type and ``value`` is not null."""
    comparison = "=" if column_type in _TEXT_TYPES else "<>"
    return f"(is_variant_null({variant}) OR {value} IS NOT NULL AND schema_of_variant({variant}) {comparison} 'STRING')"


def all_elements_match(variants: str, values: str, condition: str) -> str:
    """Build a predicate: ``condition`` holds for every variant (``sent``) and its parsed value (``read``)."""
    return f"forall(zip_with({variants}, {values}, (sent, read) -> {condition}), holds -> holds)"
