"""Summary statistics of job output, computed from the stored tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    max_by,
)

from marketlens.operators.merge import union_all


def _union_coin_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``coin_id`` for every input row. The ID is null for tables without an ID column."""

    def select_coin_ids(name: str, df: DataFrame) -> DataFrame:
        coin_id_sql = next(
            (column for column in ("coin_id", "id") if column in df.columns),
            "CAST(NULL AS string)",
        )
        return df.selectExpr(f"'{name}' AS table_name", f"{coin_id_sql} AS coin_id")

    return union_all(select_coin_ids(name, df) for name, df in tables.items())


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` and ``coin_count`` for each table, including empty tables."""
    coin_ids = _union_coin_ids(tables).withColumn("weight", lit(1))
    table_names = coin_ids.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    return (
        coin_ids.unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            count("weight").alias("row_count"),
            count_distinct("coin_id").alias("coin_count"),
        )
    )


def count_rows_per_coin(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per coin in each table, using the keys of ``tables`` as the output column names."""
    counts = [expr(f"count_if(table_name = '{name}') AS {name}") for name in tables]
    return (
        _union_coin_ids(tables)
        .filter("coin_id IS NOT NULL")
        .groupBy("coin_id")
        .agg(*counts)
    )


def summarize_coin_state(
    market_log: DataFrame,
    snapshot: DataFrame,
    rank_changes: DataFrame,
    history_mart: DataFrame,
) -> DataFrame:
    """Return per-table row counts, the latest version time and the latest daily price for each coin in any table."""
    projections = [
        market_log.selectExpr("id AS coin_id", "true AS log_rows"),
        snapshot.selectExpr("coin_id", "true AS snapshot_rows", "valid_from"),
        rank_changes.selectExpr(
            "coin_id", "true AS change_rows", "is_current AS current_changes"
        ),
        history_mart.selectExpr(
            "coin_id",
            "true AS mart_days",
            "is_90d_high AS high_days",
            "price_date",
            "price_usd",
        ),
    ]
    flags = (
        "log_rows",
        "snapshot_rows",
        "change_rows",
        "mart_days",
        "current_changes",
        "high_days",
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), projections
    ).filter("coin_id IS NOT NULL")
    return combined.groupBy("coin_id").agg(
        *(count_if(flag).alias(flag) for flag in flags),
        F.max("valid_from").alias("last_version_at"),
        F.max("price_date").alias("price_date"),
        max_by("price_usd", "price_date").alias("price_usd"),
    )


def purge_report(
    logs_before: Mapping[str, DataFrame], logs_after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the retained and deleted row counts for each log and extraction date."""

    def union_extraction_dates(
        logs: Mapping[str, DataFrame], retained: bool
    ) -> DataFrame:
        return union_all(
            log.selectExpr(
                f"'{name}' AS table_name",
                "to_date(extracted_at) AS extracted_date",
                f"{retained} AS kept",
            )
            for name, log in logs.items()
        )

    return (
        union_extraction_dates(logs_before, retained=False)
        .union(union_extraction_dates(logs_after, retained=True))
        .groupBy("table_name", "extracted_date")
        .agg(
            expr("count_if(kept) AS kept_rows"),
            expr("count_if(NOT kept) - count_if(kept) AS deleted_rows"),
        )
    )
