"""Tables maintained incrementally from the market and global log streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.times import period_start, poll_start
from marketlens.models import ranks, staging
from marketlens.models.performance import dominance
from marketlens.operators.top import first_per_group, desc_nulls_first, max_struct
from marketlens.session import cached
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.sink import start_stream
from marketlens.tables import AMOUNT, GLOBAL_LOG, PRICE, TIME, Grain, Table

LIVE_MARKETS = Table(
    "live_markets",
    {**staging.get_quote_column_types(ranks.RECORDED_COLUMNS), "rows_seen": "bigint"},
    key=("coin_id",),
)
DISTINCT_QUOTES = Table(
    "distinct_quotes",
    {"coin_id": "string", "quoted_at": TIME, "price_usd": PRICE},
    key=("coin_id", "quoted_at", "price_usd"),
    partitioned_by="quoted_at",
    grain=Grain.DAY,
)
NEWEST_QUOTES = Table("newest_quotes", DISTINCT_QUOTES.types, key=("coin_id",))
HOURLY_CANDLES = Table(
    "hourly_candles",
    {
        "coin_id": "string",
        "hour_start": TIME,
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), PRICE
        ),
        "row_count": "bigint",
        "opened_at": TIME,
        "closed_at": TIME,
    },
    key=("coin_id", "hour_start"),
    partitioned_by="hour_start",
    grain=Grain.HOUR,
)
_POLLED_COIN_TYPES = staging.get_quote_column_types(["market_cap_usd"])
POLL_TOTALS = Table(
    "poll_totals",
    {"poll_at": TIME, **GLOBAL_LOG.types},
    key=("poll_at",),
    partitioned_by="poll_at",
)
POLL_SHARES = Table(
    "poll_shares",
    {
        "poll_at": TIME,
        **_POLLED_COIN_TYPES,
        "has_total": "boolean",
        "total_market_cap_usd": AMOUNT,
        "dominance_pct": "double",
    },
    key=("coin_id", "poll_at"),
    partitioned_by="poll_at",
    grain=Grain.HOUR,
)


def track_latest_markets(
    warehouse: Warehouse, market_log_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each coin's latest price, market cap and rank. Late rows are counted but never overwrite newer ones."""
    quotes_df = (
        staging.quotes(market_log_df)
        .withColumn("rows_seen", expr("1L"))
        .select(*LIVE_MARKETS.columns)
    )
    return start_stream(
        quotes_df, warehouse, LIVE_MARKETS.name, _merge_latest_rows, every
    )


def _merge_latest_rows(warehouse: Warehouse, batch: DataFrame) -> None:
    snapshot = warehouse.open(LIVE_MARKETS)
    latest = max_struct(staging.get_recency_columns(ranks.RECORDED_COLUMNS)).alias(
        "latest"
    )
    coins_df = (
        snapshot.read()
        .unionByName(batch)
        .groupBy("coin_id")
        .agg(latest, F.sum("rows_seen").alias("rows_seen"))
    )
    warehouse.publish(
        snapshot.replace(coins_df.select("coin_id", "latest.*", "rows_seen"))
    )


def emit_distinct_quotes(
    warehouse: Warehouse, market_log_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and append source quotes, no matter how late a duplicate arrives."""
    quotes_df = market_log_df.selectExpr(
        "id AS coin_id", "last_updated AS quoted_at", "current_price AS price_usd"
    ).dropna()
    return start_stream(
        quotes_df,
        warehouse,
        DISTINCT_QUOTES.name,
        _append_new_quotes,
        every,
        [DISTINCT_QUOTES],
    )


def _append_new_quotes(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append unseen quotes, checking only the affected daily partitions for duplicates.

    Duplicates of each coin's latest quote are dropped first, or stale coins would make every batch scan old partitions.
    """
    key_columns = list(DISTINCT_QUOTES.key)
    latest_quotes_snapshot = warehouse.open(NEWEST_QUOTES)
    with cached(
        batch.distinct().join(latest_quotes_snapshot.read(), key_columns, "left_anti")
    ) as candidates_df:
        snapshot = warehouse.open(DISTINCT_QUOTES).touched_by(candidates_df)
        latest_df = first_per_group(
            latest_quotes_snapshot.read().union(candidates_df),
            NEWEST_QUOTES.key,
            desc_nulls_first(*key_columns),
        )
        warehouse.publish(
            snapshot.append(
                candidates_df.join(snapshot.read(), key_columns, "left_anti")
            ),
            latest_quotes_snapshot.replace(latest_df),
        )


def maintain_hourly_candles(
    warehouse: Warehouse, market_log_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain OHLC candles per coin and load hour. Each row becomes a candle that is merged into the existing one."""
    valid_prices_df = market_log_df.filter("id IS NOT NULL AND current_price > 0")
    single_row_candles_df = valid_prices_df.withColumn(
        "hour_start", period_start("extracted_at", 60)
    ).selectExpr(
        "id AS coin_id",
        "hour_start",
        *(
            f"current_price AS {prefix}_price"
            for prefix in ("open", "high", "low", "close")
        ),
        "1L AS row_count",
        "extracted_at AS opened_at",
        "extracted_at AS closed_at",
    )
    return start_stream(
        single_row_candles_df, warehouse, HOURLY_CANDLES.name, _merge_candles, every
    )


def _merge_candles(warehouse: Warehouse, batch: DataFrame) -> None:
    snapshot = warehouse.open(HOURLY_CANDLES).touched_by(batch)
    hourly_groups = snapshot.read().unionByName(batch).groupBy("hour_start", "coin_id")
    candles_df = hourly_groups.agg(
        expr("min(struct(opened_at, open_price)).open_price AS open_price"),
        expr("max(high_price) AS high_price"),
        expr("min(low_price) AS low_price"),
        expr("max(struct(closed_at, close_price)).close_price AS close_price"),
        expr("sum(row_count) AS row_count"),
        expr("min(opened_at) AS opened_at"),
        expr("max(closed_at) AS closed_at"),
    )
    warehouse.publish(snapshot.replace(candles_df))


def maintain_dominance(
    warehouse: Warehouse,
    market_log_df: DataFrame,
    global_log_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each coin's market share per poll from the poll's latest rows in each log; see ``read_dominance``.

    Stream-stream joins support only append mode, so they cannot update a share when a newer row for a poll arrives.
    Instead, both streams are unioned into one query that stores each side's latest rows and joins the hours affected
    by each micro-batch.
    """
    coins_df = (
        staging.quotes(market_log_df)
        .filter("coin_id IS NOT NULL")
        .select(*_POLLED_COIN_TYPES)
    )
    combined_df = coins_df.unionByName(
        global_log_df, allowMissingColumns=True
    ).withColumn("poll_at", poll_start())
    return start_stream(
        combined_df, warehouse, POLL_SHARES.name, _update_market_shares, every
    )


def _update_market_shares(warehouse: Warehouse, batch: DataFrame) -> None:
    shares_snapshot = warehouse.open(POLL_SHARES).touched_by(batch)
    incoming_coins_df = batch.filter("coin_id IS NOT NULL").select(
        "poll_at", *_POLLED_COIN_TYPES
    )
    candidates_df = (
        shares_snapshot.read()
        .select(*incoming_coins_df.columns)
        .union(incoming_coins_df)
    )
    coins_df = staging.latest_markets(
        candidates_df, candidates_df.columns, per=["poll_at"]
    )

    totals_snapshot = warehouse.open(POLL_TOTALS).touched_by(batch)
    incoming_totals_df = batch.filter("coin_id IS NULL").select(*POLL_TOTALS.columns)
    with cached(
        staging.get_latest_global_stats_per_period(
            totals_snapshot.read().union(incoming_totals_df), "poll_at"
        )
    ) as totals_df:
        hour = period_start("poll_at", 60).alias("hour")
        affected_totals_df = totals_df.select("*", hour).join(
            batch.select(hour).distinct(), "hour", "left_semi"
        )
        # Small enough to broadcast: at most two rows per hour in the batch.
        totals_lookup_df = broadcast(
            affected_totals_df.selectExpr(
                "poll_at", "total_market_cap_usd", "true AS has_total"
            )
        )
        shares_df = (
            coins_df.join(totals_lookup_df, "poll_at", "left")
            .fillna(False)
            .withColumn("dominance_pct", dominance())
        )
        warehouse.publish(
            totals_snapshot.replace(totals_df), shares_snapshot.replace(shares_df)
        )


def read_dominance(warehouse: Warehouse) -> DataFrame:
    """Read the market shares for polls that are present in both logs."""
    shares_df = warehouse.open(POLL_SHARES).read().filter("has_total")
    return shares_df.select(
        "coin_id", "poll_at", "market_cap_usd", "total_market_cap_usd", "dominance_pct"
    )
