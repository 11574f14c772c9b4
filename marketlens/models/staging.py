"""Staging models that rename raw columns to their business names, and filter and deduplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.operators.sequences import deduplicate_by_key_and_time
from marketlens.operators.top import first_per_group, desc_nulls_first
from marketlens.tables import GLOBAL_LOG, MARKET_LOG

# Raw-to-staging column names. Unlisted columns keep their raw names.
MARKET_COLUMN_MAPPING = {
    "id": "coin_id",
    "symbol": "coin_symbol",
    "name": "coin_name",
    "current_price": "price_usd",
    "market_cap": "market_cap_usd",
    "total_volume": "volume_24h_usd",
    "high_24h": "high_24h_usd",
    "low_24h": "low_24h_usd",
    "price_change_24h": "price_change_24h_usd",
    "ath": "all_time_high_usd",
    "ath_date": "all_time_high_date",
    "last_updated": "last_updated_at",
}
GLOBAL_COLUMN_MAPPING = {
    "btc_dominance": "btc_dominance_pct",
    "eth_dominance": "eth_dominance_pct",
}

QUOTE_COLUMNS = [
    MARKET_COLUMN_MAPPING.get(column, column) for column in MARKET_LOG.columns
]

_RECENCY_COLUMNS = ["extracted_at", "last_updated_at"]
_TIE_BREAKERS = [
    column for column in QUOTE_COLUMNS if column not in ("coin_id", *_RECENCY_COLUMNS)
]

GLOBAL_RECENCY_COLUMNS = [
    "extracted_at",
    *(column for column in GLOBAL_LOG.columns if column != "extracted_at"),
]


def quotes(market_log: DataFrame) -> DataFrame:
    """Return the full market log with staging column names."""
    return market_log.withColumnsRenamed(MARKET_COLUMN_MAPPING)


def get_recency_columns(columns: Sequence[str]) -> list[str]:
    """Return the staging columns to sort by, descending, to select a coin's latest values of ``columns``.

    The order is load time, quote time, then the other columns in schema order as deterministic tie-breakers.
    Tie-breakers after the last requested column cannot affect the result, so they are omitted to allow column pruning.
    """
    n_tie_breakers = max(
        (
            _TIE_BREAKERS.index(column) + 1
            for column in columns
            if column in _TIE_BREAKERS
        ),
        default=0,
    )
    return _RECENCY_COLUMNS + _TIE_BREAKERS[:n_tie_breakers]


def get_quote_column_types(columns: Sequence[str]) -> dict[str, str]:
    """Return the names and types of the staging columns required to find the latest values of ``columns``."""
    required = {"coin_id", *get_recency_columns(columns)}
    return {
        column: dtype
        for column, dtype in zip(QUOTE_COLUMNS, MARKET_LOG.types.values())
        if column in required
    }


def latest_markets(
    market_log: DataFrame,
    columns: Sequence[str] = QUOTE_COLUMNS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` from the latest row for each coin, optionally also grouping by the ``per`` columns.

    Null ids are treated as one coin. A coin that is no longer polled keeps its last row, so ranks may not be unique.
    """
    sort_order = desc_nulls_first(*get_recency_columns(columns))
    return first_per_group(
        quotes(market_log), [*per, "coin_id"], sort_order
    ).selectExpr(*columns)


def observations(market_log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by coin and load time, keeping ``columns`` from the latest row. Rows with a null id are dropped."""
    valid_quotes = quotes(market_log).filter("coin_id IS NOT NULL")
    latest = deduplicate_by_key_and_time(
        valid_quotes,
        "coin_id",
        "extracted_at",
        desc_nulls_first(*get_recency_columns(columns)),
    )
    return latest.selectExpr("coin_id", *columns, "extracted_at")


def latest_global(global_log: DataFrame) -> DataFrame:
    """Return the latest global stats row, or no rows if the log is empty. Nulls are not filled from older rows."""
    return (
        global_log.orderBy(*desc_nulls_first(*GLOBAL_RECENCY_COLUMNS))
        .limit(1)
        .withColumnsRenamed(GLOBAL_COLUMN_MAPPING)
    )


def get_latest_global_stats_per_period(
    global_log: DataFrame, period_column: str
) -> DataFrame:
    """Return the latest global log row for each value of ``period_column``, keeping the raw column names."""
    return first_per_group(
        global_log, [period_column], desc_nulls_first(*GLOBAL_RECENCY_COLUMNS)
    )


def clean_price_history(price_history: DataFrame) -> DataFrame:
    """Drop rows with a null price. Zero prices are kept, and missing dates are not filled."""
    return price_history.filter("price_usd IS NOT NULL")
