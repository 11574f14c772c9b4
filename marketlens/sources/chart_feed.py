"""Parser for the chart feed: three series of ``[epoch milliseconds, value]`` pairs for one coin.

Looking up each price's timestamp in the other series would take quadratic time. Instead, all points in a response are
sorted into one index, where entries with the same timestamp are adjacent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

from marketlens.tables import PRICE_HISTORY

# Payload schema and the source series for each history column. Non-numeric values populate ``unreadable``, the
# corrupt-record column.
PAYLOAD_SCHEMA = """struct<
    prices: array<array<decimal(38,12)>>,
    market_caps: array<array<decimal(38,4)>>,
    total_volumes: array<array<decimal(38,4)>>,
    unreadable: string>"""
SERIES = {
    "price_usd": "prices",
    "market_cap_usd": "market_caps",
    "volume_usd": "total_volumes",
}

# Valid timestamp range in epoch milliseconds (years 1 to 9999).
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999

# Series IDs in the index start at 1. Each price also adds a marker entry, which sorts first within its timestamp.
_MARKER = 0


def read_content(responses: DataFrame) -> DataFrame:
    """Parse one record per distinct price timestamp. Duplicates keep the first position and the last value."""
    return (
        responses.withColumn(
            "body",
            from_json(
                "payload", PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "unreadable"}
            ),
        )
        .withColumn(
            "sound",
            expr(
                " AND ".join(
                    ["body.unreadable IS NULL", *map(_series_is_valid, SERIES)]
                )
            ),
        )
        .withColumn("index", expr(f"if(sound, {_sorted_index()}, NULL)"))
        .withColumn("index", expr(_last_per_timestamp_and_series()))
        .withColumn("records", expr(_record_per_marker()))
    )


def _series_is_valid(column: str) -> str:
    """Build a SQL predicate that checks that a series contains only valid ``[timestamp, value]`` pairs.

    ``from_json`` accepts quoted numbers, so the raw series is also checked for strings.
    """
    contains_string = (
        f"""contains(to_json(try_variant_get(document, '$.{SERIES[column]}')), '"')"""
    )
    is_valid_timestamp = f"point[0] BETWEEN {_FIRST_MILLI} AND {_LAST_MILLI}"
    is_valid_value = f"(point[1] IS NULL OR try_cast(point[1] AS {PRICE_HISTORY.types[column]}) IS NOT NULL)"
    is_valid_point = (
        f"if(size(point) = 2, {is_valid_timestamp} AND {is_valid_value}, false)"
    )
    return f"NOT {contains_string} AND forall(body.{SERIES[column]}, point -> {is_valid_point})"


def _sorted_index() -> str:
    """Build SQL for a sorted index with an entry for every point.

    Marker positions are negated, so the last marker for a timestamp refers to its first price.
    """

    def build_entries_expr(series_name: str, series_id: int, position_expr: str) -> str:
        entry_expr = f"struct(bigint(point[0]) AS millis, {series_id} AS series, {position_expr} AS position)"
        return f"transform(body.{series_name}, (point, i) -> {entry_expr})"

    series_exprs = ", ".join(
        build_entries_expr(series_name, series_id, "i")
        for series_id, series_name in enumerate(SERIES.values(), 1)
    )
    return f"sort_array(concat({build_entries_expr('prices', _MARKER, '-i')}, {series_exprs}))"


def _last_per_timestamp_and_series() -> str:
    same_as_next = "get(index, i + 1).millis = entry.millis AND get(index, i + 1).series = entry.series"
    return f"filter(index, (entry, i) -> ({same_as_next}) IS NOT TRUE)"


def _record_per_marker() -> str:
    """Build SQL that produces one record per marker, in payload order.

    Only lower series IDs can sort between a marker and its entry for series N, so a lookahead of N entries is enough.
    """

    def build_value_expr(column: str, series_id: int) -> str:
        candidates = [f"get(index, i + {offset})" for offset in range(1, series_id + 1)]
        when_clauses = " ".join(
            f"WHEN {e}.series = {series_id} AND {e}.millis = entry.millis THEN {e}.position"
            for e in candidates
        )
        return f"CAST(body.{SERIES[column]}[CASE {when_clauses} END][1] AS {PRICE_HISTORY.types[column]}) AS {column}"

    value_exprs = ", ".join(
        build_value_expr(column, series_id)
        for series_id, column in enumerate(SERIES, 1)
    )
    record_expr = f"struct(-entry.position AS first_position, entry.millis AS millis, {value_exprs})"
    return f"sort_array(array_compact(transform(index, (entry, i) -> if(entry.series = {_MARKER}, {record_expr}, NULL))))"
