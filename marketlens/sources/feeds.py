"""Validate and flatten the landed responses of the three JSON feeds.

All transformations are row-level, so they need no shuffle and run unchanged on a stream.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from marketlens import tables
from marketlens.functions.json_values import with_parsed_json
from marketlens.functions.times import from_epoch_millis
from marketlens.sources import chart_feed, global_feed, markets_feed
from marketlens.tables import Table

HTTP_OK = 200


@dataclass(frozen=True)
class Feed:
    """A feed definition, with the landing table for its responses and the raw table they are loaded into.

    ``read_content`` takes responses with a parsed ``document`` and adds the ``records`` array and the validity flag
    ``sound``.
    """

    name: str
    landing: Table
    target: Table
    read_content: Callable[[DataFrame], DataFrame]

    @property
    def seen(self) -> Table:
        """The table of processed response IDs, whether loaded or rejected."""
        return Table(
            f"seen_{self.landing.name}",
            self.landing.pick("response_id"),
            key=("response_id",),
        )


MARKETS = Feed(
    "markets", tables.MARKET_PAYLOADS, tables.MARKET_LOG, markets_feed.read_content
)
GLOBAL = Feed(
    "global", tables.GLOBAL_PAYLOADS, tables.GLOBAL_LOG, global_feed.read_content
)
CHART = Feed(
    "chart", tables.CHART_PAYLOADS, tables.PRICE_HISTORY, chart_feed.read_content
)
FEEDS = (MARKETS, GLOBAL, CHART)


def validate(feed: Feed, responses: DataFrame) -> DataFrame:
    """Validate each response as a whole.

    Accepted responses get ``records``. Rejected responses get a ``reason`` and keep their ``payload``.

    The reason is ``http_error`` for any status but 200, ``malformed_json`` unless the body is one complete JSON value,
    and ``bad_content`` for a schema mismatch, a missing key or a value that does not fit its column type. Extra keys,
    explicit nulls and empty arrays are allowed.
    """
    reason_expr = f"""CASE WHEN NOT http_status <=> {HTTP_OK} THEN 'http_error'
                      WHEN document IS NULL THEN 'malformed_json'
                      WHEN sound IS NOT TRUE THEN 'bad_content' END"""
    validated_df = feed.read_content(
        with_parsed_json(responses, "payload", "document")
    ).withColumn("reason", expr(reason_expr))
    return validated_df.selectExpr(
        f"'{feed.name}' AS feed",
        "response_id",
        (
            "coin_id"
            if "coin_id" in feed.landing.types
            else "CAST(NULL AS string) AS coin_id"
        ),
        "extracted_at",
        "http_status",
        "if(reason IS NULL, NULL, payload) AS payload",
        "reason",
        "if(reason IS NULL, records, NULL) AS records",
    )


# Spark pushes a filter on a computed column below the projections, inlining the parsing expression at every use. The
# helpers below avoid this by exploding an expression to select rows, for which Spark does not infer a filter either.


def rejected(validated_responses: DataFrame) -> DataFrame:
    """Return the rejected responses with their original payloads."""
    response_expr = f"struct({', '.join(tables.REJECTED_RESPONSES.columns)})"
    return validated_responses.selectExpr(
        f"inline(if(reason IS NULL, NULL, array({response_expr})))"
    )


def log_rows(validated_responses: DataFrame) -> DataFrame:
    """Flatten accepted markets or global responses into log rows with their extraction timestamp."""
    return validated_responses.selectExpr(
        "inline(coalesce(records, array()))", "extracted_at"
    )


def chart_points(validated_responses: DataFrame) -> DataFrame:
    """Flatten each accepted chart response into one row per price timestamp, numbered in payload order.

    Market cap and volume are matched on the exact millisecond, and are null if there is no match.
    """
    points_df = validated_responses.selectExpr(
        "*", "posexplode(coalesce(records, array())) AS (index, point)"
    )
    point_at = from_epoch_millis("point.millis")
    return points_df.select(
        "response_id",
        expr("index + 1 AS position"),
        "coin_id",
        point_at.alias("point_at"),
        to_date(point_at).alias("price_date"),
        *(f"point.{column}" for column in chart_feed.SERIES),
        "extracted_at",
    )
