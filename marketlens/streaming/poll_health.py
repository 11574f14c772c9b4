"""Run the staging not-null tests on every poll as its rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.times import POLL_INTERVAL_MINUTES
from marketlens.session import cached, setting
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.sink import start_stream
from marketlens.tables import TIME, Table

# Maps each null-count metric to the column it checks.
NULL_COUNTERS = {
    "null_ids": "id",
    "null_symbols": "symbol",
    "null_prices": "current_price",
    "null_ranks": "market_cap_rank",
}

# Keep this low: tasks shuffle only partial aggregates per poll, and each state partition writes a file per batch.
_STATE_PARTITIONS = 4

_COUNT_COLUMN_TYPES = {
    "poll_at": TIME,
    "row_count": "bigint",
    **dict.fromkeys(NULL_COUNTERS, "bigint"),
}
POLL_HEALTH = Table(
    "poll_health",
    {**_COUNT_COLUMN_TYPES, "passed": "boolean"},
    key=("poll_at",),
    partitioned_by="poll_at",
)
POLL_ALERTS = Table(
    "poll_alerts", _COUNT_COLUMN_TYPES, key=("poll_at",), partitioned_by="poll_at"
)


def count_nulls_per_poll(market_log_df: DataFrame) -> DataFrame:
    """Return the row count, null counts and a ``passed`` flag per poll. Accepts batch or streaming DataFrames."""
    counts_df = market_log_df.groupBy(
        window("extracted_at", f"{POLL_INTERVAL_MINUTES} minutes")
    ).agg(
        expr("count(*) AS row_count"),
        *(
            expr(f"count_if({column} IS NULL) AS {counter}")
            for counter, column in NULL_COUNTERS.items()
        ),
    )
    passed_expr = f"{' + '.join(NULL_COUNTERS)} = 0 AS passed"
    return counts_df.selectExpr(
        "window.start AS poll_at", "row_count", *NULL_COUNTERS, passed_expr
    )


def watch_polls(
    warehouse: Warehouse, market_log_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain row and null counts for every poll, and one alert per failing poll.

    State grows by only one small row per half hour regardless of data volume, so no watermark is needed.
    """
    with setting(
        market_log_df.sparkSession,
        "spark.sql.shuffle.partitions",
        str(_STATE_PARTITIONS),
    ):
        return start_stream(
            count_nulls_per_poll(market_log_df),
            warehouse,
            POLL_HEALTH.name,
            _upsert_poll_counts,
            every,
        )


def _upsert_poll_counts(warehouse: Warehouse, batch: DataFrame) -> None:
    with cached(batch) as updated_counts_df:
        alerts_change = warehouse.open(POLL_ALERTS).upsert(
            updated_counts_df.filter("NOT passed")
        )
        warehouse.publish(
            warehouse.open(POLL_HEALTH).upsert(updated_counts_df), alerts_change
        )
