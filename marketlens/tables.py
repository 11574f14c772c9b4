"""Explicit schemas, primary keys and partition layouts for all tables. Nothing is inferred from the data."""

from dataclasses import dataclass, field
from datetime import date
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr

# With precision 22, decimal division keeps a scale of at least 15, which is needed to round percentages exactly.
PRICE = "decimal(22,12)"
AMOUNT = "decimal(22,4)"
SUPPLY = "decimal(38,8)"
TIME = "timestamp_ntz"

# Partition value for rows whose partitioning column is null. It sorts after every date.
OPEN_PARTITION = "open"

# Name of the stored partition column, and the separator between the period and the bucket in its values.
PARTITION = "part"
BUCKET_SEPARATOR = "."


class Grain(IntEnum):
    """Time granularity of a partition. Each value is the length of the ISO 8601 prefix that identifies the period."""

    HOUR = len("yyyy-mm-ddThh")
    DAY = len("yyyy-mm-dd")
    MONTH = len("yyyy-mm")


@dataclass(frozen=True, eq=False)
class Table:
    """Table definition: name, ordered column types, optional primary key and the time column to partition by.

    If ``bucketed_by`` is set, each period is split into hash buckets on that column. ``restated`` maps columns to
    equivalent expressions over the partition column, which enables partition pruning for filters on those columns.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    partitioned_by: str | None = None
    grain: Grain = Grain.MONTH
    bucketed_by: str | None = None
    restated: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def pick(self, *columns: str) -> dict[str, str]:
        """Return the types of the given columns, for use in a derived table's schema."""
        return {column: self.types[column] for column in columns}

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. ``limit(0)`` lets the optimizer prune joins and unions with it."""
        return (
            spark.range(0)
            .selectExpr(
                *(f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in self.types.items())
            )
            .limit(0)
        )

    def partition(self, num_buckets: int) -> Column:
        """Return each row's partition value: its period, followed by its bucket ID if the table is bucketed."""
        time_expr = (
            self.partitioned_by
            if self.grain is Grain.HOUR
            else f"to_date({self.partitioned_by})"
        )
        period = expr(
            f"coalesce(replace(left(CAST({time_expr} AS string), {self.grain:d}), ' ', 'T'), '{OPEN_PARTITION}')"
        )
        return (
            concat_ws(BUCKET_SEPARATOR, period, self.bucket(num_buckets))
            if self.bucketed_by
            else period
        )

    def bucket(self, num_buckets: int) -> Column:
        """Return each row's bucket ID by hashing ``bucketed_by``, falling back to the key and then to all columns."""
        hash_columns = self.bucketed_by or ", ".join(self.key or self.columns)
        return expr(f"CAST(pmod(xxhash64({hash_columns}), {num_buckets:d}) AS string)")

    def period_at(self, timestamp: date) -> str:
        """Return the partition period that contains ``timestamp``. Period strings sort chronologically."""
        return timestamp.isoformat()[: self.grain]


# Landing tables: one row per HTTP response or flat daily record.

_RESPONSE_TYPES = {"extracted_at": TIME, "http_status": "int", "payload": "string"}
_DAILY_PRICE_TYPES = {
    "coin_id": "string",
    "price_date": "date",
    "price_usd": PRICE,
    "market_cap_usd": AMOUNT,
    "volume_usd": AMOUNT,
    "extracted_at": TIME,
}

MARKET_PAYLOADS = Table(
    "market_payloads",
    {"response_id": "bigint", **_RESPONSE_TYPES},
    key=("response_id",),
)
GLOBAL_PAYLOADS = Table(
    "global_payloads",
    {"response_id": "bigint", **_RESPONSE_TYPES},
    key=("response_id",),
)
CHART_PAYLOADS = Table(
    "chart_payloads",
    {"response_id": "bigint", "coin_id": "string", **_RESPONSE_TYPES},
    key=("response_id",),
)
PRICE_RECORDS = Table(
    "price_records", {"record_id": "bigint", **_DAILY_PRICE_TYPES}, key=("record_id",)
)

# Raw layer and snapshot tables.

MARKET_LOG = Table(
    "raw_coins_markets",
    {
        "id": "string",
        "symbol": "string",
        "name": "string",
        "current_price": PRICE,
        "market_cap": AMOUNT,
        "market_cap_rank": "int",
        "total_volume": AMOUNT,
        "high_24h": PRICE,
        "low_24h": PRICE,
        "price_change_24h": PRICE,
        "price_change_pct_24h": PRICE,
        "circulating_supply": SUPPLY,
        "total_supply": SUPPLY,
        "ath": PRICE,
        "ath_date": TIME,
        "last_updated": TIME,
        "extracted_at": TIME,
    },
    partitioned_by="extracted_at",
    grain=Grain.DAY,
)
GLOBAL_LOG = Table(
    "raw_global_stats",
    {
        "active_cryptocurrencies": "int",
        "total_market_cap_usd": AMOUNT,
        "total_volume_usd": AMOUNT,
        "btc_dominance": PRICE,
        "eth_dominance": PRICE,
        "market_cap_change_pct_24h": PRICE,
        "extracted_at": TIME,
    },
    partitioned_by="extracted_at",
)
PRICE_HISTORY = Table(
    "raw_price_history",
    _DAILY_PRICE_TYPES,
    key=("coin_id", "price_date"),
    partitioned_by="price_date",
    bucketed_by="coin_id",
)


def _null_only_if_open(end: str) -> str:
    """Return a SQL expression for ``end`` that lets Spark infer it is null if and only if the partition is open."""
    return f"if({PARTITION} = '{OPEN_PARTITION}', NULL, coalesce({end}, TIMESTAMP_NTZ '1970-01-01'))"


# SCD Type 2 tables are partitioned by version end time, so a run overwrites open versions and appends closed ones.
RANK_SNAPSHOT = Table(
    "coin_rank_snapshot",
    {
        "coin_id": "string",
        "coin_symbol": "string",
        "coin_name": "string",
        "price_usd": PRICE,
        "market_cap_usd": AMOUNT,
        "market_cap_rank": "int",
        "extracted_at": TIME,
        "valid_from": TIME,
        "valid_to": TIME,
    },
    key=("coin_id", "valid_from"),
    partitioned_by="valid_to",
    restated={"valid_to": _null_only_if_open("valid_to")},
)

RAW_TABLES = (MARKET_LOG, GLOBAL_LOG, PRICE_HISTORY)

# Data marts.

PERFORMANCE_MART = Table(
    "fct_coin_performance",
    {
        **RANK_SNAPSHOT.pick(
            "coin_id",
            "coin_symbol",
            "coin_name",
            "price_usd",
            "market_cap_usd",
            "market_cap_rank",
        ),
        "volume_24h_usd": AMOUNT,
        "price_change_pct_24h": PRICE,
        "price_range_24h": "double",
        "volatility_pct_24h": "double",
        "pct_of_ath": "double",
        "volume_to_mcap_ratio": "double",
        "total_market_cap_usd": AMOUNT,
        "btc_dominance_pct": PRICE,
        "global_mcap_change_pct_24h": PRICE,
        "coin_market_dominance_pct": "double",
        "extracted_at": TIME,
    },
    key=("coin_id",),
)
HISTORY_MART = Table(
    "fct_coin_price_history",
    {
        **RANK_SNAPSHOT.pick("coin_id", "coin_symbol", "coin_name"),
        **PRICE_HISTORY.pick("price_date", "price_usd", "market_cap_usd", "volume_usd"),
        "daily_return_pct": "double",
        "price_7d_avg": "double",
        "price_30d_avg": "double",
        "volatility_7d": "double",
        "volatility_30d": "double",
        "volume_7d_avg": "double",
        "price_rank_desc": "bigint",
        "is_90d_high": "boolean",
        "pct_from_90d_high": "double",
        "pct_of_ath": "double",
    },
    key=("coin_id", "price_date"),
    partitioned_by="price_date",
    bucketed_by="coin_id",
)
RANK_CHANGE_MART = Table(
    "fct_coin_rank_changes",
    {
        **RANK_SNAPSHOT.pick("coin_id", "coin_name", "coin_symbol"),
        "current_rank": "int",
        "previous_rank": "int",
        "rank_change": "int",
        "direction": "string",
        "positions_moved": "int",
        "price_at_change": PRICE,
        "market_cap_at_change": AMOUNT,
        "changed_at": TIME,
        "valid_until": TIME,
        "is_current": "boolean",
    },
    key=("coin_id", "changed_at"),
    partitioned_by="valid_until",
    restated={
        "valid_until": _null_only_if_open("valid_until"),
        "is_current": f"{PARTITION} = '{OPEN_PARTITION}'",
    },
)

MARTS = (PERFORMANCE_MART, HISTORY_MART, RANK_CHANGE_MART)

# Pipeline state and audit tables.

LATEST_LOGGED_ROWS = Table("latest_logged_rows", MARKET_LOG.types, key=("id",))
MERGED_VERSIONS = Table(
    "merged_versions",
    RANK_SNAPSHOT.pick("coin_id", "valid_from", "market_cap_rank"),
    key=("coin_id",),
)
REJECTED_RESPONSES = Table(
    "rejected_responses",
    {"feed": "string", **CHART_PAYLOADS.types, "reason": "string"},
    key=("feed", "response_id"),
)
CHECK_RESULTS = Table(
    "check_results",
    {
        "table_name": "string",
        "column_name": "string",
        "check_name": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
    key=("table_name", "column_name", "check_name"),
)
CHECK_EVIDENCE = Table(
    "check_evidence",
    {
        "found_in": "string",
        **CHECK_RESULTS.pick(*CHECK_RESULTS.key),
        "value": "string",
        "occurrences": "bigint",
    },
)
FORECAST_SCORES = Table(
    "forecast_scores", {"score": "string", "value": "double"}, key=("score",)
)

# Output tables of maintenance and backfill jobs.

COMPACT_MARKET_LOG = Table(
    "compact_coins_markets",
    {**MARKET_LOG.types, "copies": "bigint"},
    partitioned_by="extracted_at",
    grain=Grain.DAY,
)
CLEAN_QUOTES = Table("clean_quotes", MARKET_LOG.types)
BAD_QUOTES = Table("bad_quotes", {**MARKET_LOG.types, "reasons": "string"})
BAD_VERSIONS = Table("bad_versions", {**RANK_SNAPSHOT.types, "reason": "string"})
DAILY_PERFORMANCE = Table(
    "daily_performance",
    {
        "as_of_date": "date",
        **PERFORMANCE_MART.pick(
            "coin_id", "price_usd", "market_cap_usd", "market_cap_rank", "extracted_at"
        ),
        **PERFORMANCE_MART.pick("total_market_cap_usd", "coin_market_dominance_pct"),
    },
    key=("as_of_date", "coin_id"),
    partitioned_by="as_of_date",
    grain=Grain.DAY,
)
