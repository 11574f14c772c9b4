"""Audits of the raw tables and the snapshot, which the data quality suite does not cover."""

from collections.abc import Mapping
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from marketlens.functions.times import POLL_INTERVAL_MINUTES
from marketlens.operators.groups import cross_join_single_row
from marketlens.operators.merge import union_all
from marketlens.operators.sequences import with_neighbours
from marketlens.operators.versions import with_adjacent_versions


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the not-null check result for every column of each table, along with the table's row count."""

    def profile_nulls(name: str, df: DataFrame) -> DataFrame:
        counts_sql = ", ".join(
            f"struct('{c}' AS column_name, count_if({c} IS NULL) AS failures)"
            for c in df.columns
        )
        null_counts = df.selectExpr(
            "count(*) AS row_count", f"array({counts_sql}) AS columns"
        )
        return null_counts.selectExpr(
            f"'{name}' AS table_name", "row_count", "inline(columns)"
        )

    profiles = union_all(profile_nulls(name, df) for name, df in tables.items())
    return profiles.selectExpr(
        "table_name", "column_name", "row_count", "failures", "failures = 0 AS passed"
    )


def find_duplicate_observations(market_log: DataFrame) -> DataFrame:
    """Find duplicates by coin and extraction time. If they conflict, the latest row depends on the tiebreaker."""
    variants = market_log.filter("id IS NOT NULL").groupBy(*market_log.columns).count()
    return (
        variants.groupBy("id", "extracted_at")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .filter("row_count > 1")
        .selectExpr(
            "id AS coin_id",
            "extracted_at",
            "row_count",
            "variants",
            "variants > 1 AS conflicting",
        )
    )


def find_orphan_coins(
    tables: Mapping[str, tuple[DataFrame, str]], market_log: DataFrame
) -> DataFrame:
    """Return the coins in each table that are missing from the market log, with their row count and latest date.

    ``tables`` maps each table name to its DataFrame and the name of its date column.
    """
    coin_dates = union_all(
        df.selectExpr(
            f"'{name}' AS table_name", "coin_id", f"to_date({date_column}) AS day"
        )
        for name, (df, date_column) in tables.items()
    )
    coin_stats = (
        coin_dates.filter("coin_id IS NOT NULL")
        .groupBy("table_name", "coin_id")
        .agg(count("*").alias("row_count"), F.max("day").alias("last_date"))
    )
    logged_coin_ids = market_log.selectExpr("id AS coin_id").distinct()
    return coin_stats.join(logged_coin_ids, "coin_id", "left_anti").selectExpr(
        *coin_stats.columns
    )


def find_snapshot_violations(snapshot: DataFrame) -> DataFrame:
    """Return the versions that violate SCD Type 2 integrity, each with the first violation that applies."""
    violation_sql = """CASE WHEN coin_id IS NULL THEN 'null_key'
                      WHEN valid_to <= valid_from THEN 'empty_period'
                      WHEN valid_to IS NULL AND following IS NOT NULL THEN 'left_open'
                      WHEN valid_to > following THEN 'overlap'
                      WHEN valid_to < following THEN 'gap'
                      WHEN valid_to IS NOT NULL AND following IS NULL THEN 'no_open_version' END"""
    with_next_start = with_adjacent_versions(
        snapshot, "coin_id", following={"following": "valid_from"}
    )
    return with_next_start.selectExpr(
        "coin_id",
        "valid_from",
        "valid_to",
        "if(coin_id IS NULL, NULL, following) AS next_valid_from",
        f"{violation_sql} AS problem",
    ).filter("problem IS NOT NULL")


def quote_freshness(
    market_log: DataFrame,
    late_after: timedelta = timedelta(minutes=2 * POLL_INTERVAL_MINUTES),
    dropped_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each coin's polling statistics and status: ``fresh``, ``stale`` at the source, or ``dropped``.

    An interval between loads longer than ``late_after`` is a gap. A quote lagging its load by more than that is stale.
    """
    loads = (
        market_log.filter("id IS NOT NULL")
        .groupBy(col("id").alias("coin_id"), "extracted_at")
        .agg(F.max("last_updated").alias("quoted"))
    )
    with_previous_load = with_neighbours(
        loads, "coin_id", "extracted_at", previous={"loaded_before": "extracted_at"}
    )
    load_interval = expr("extracted_at - loaded_before")
    coin_stats = with_previous_load.groupBy("coin_id").agg(
        count("*").alias("loads"),
        count_if(load_interval > lit(late_after)).alias("gaps"),
        F.max(load_interval).cast("bigint").alias("longest_step_seconds"),
        F.max("extracted_at").alias("last_loaded"),
        F.max("quoted").alias("last_quoted"),
    )
    status = (
        when(expr("newest_load - last_loaded") > lit(dropped_after), "dropped")
        .when(expr("last_loaded - last_quoted") <= lit(late_after), "fresh")
        .otherwise("stale")
    )
    latest_load = market_log.selectExpr("max(extracted_at) AS newest_load")
    return (
        cross_join_single_row(coin_stats, latest_load)
        .withColumn("status", status)
        .drop("newest_load")
    )


def reconcile_feeds(
    price_history: DataFrame,
    market_log: DataFrame,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Compare each daily price with that day's price range in the markets feed, widened by ``tolerance``."""
    daily_ranges = (
        market_log.filter("id IS NOT NULL AND current_price > 0")
        .groupBy(expr("id AS coin_id"), expr("to_date(extracted_at) AS price_date"))
        .agg(
            F.min("current_price").alias("logged_low"),
            F.max("current_price").alias("logged_high"),
        )
    )
    daily_prices = price_history.selectExpr(
        "coin_id", "price_date", "price_usd AS history_price"
    )
    status_sql = f"""CASE WHEN history_price IS NULL THEN 'missing'
        WHEN history_price BETWEEN {1 - tolerance} * logged_low AND {1 + tolerance} * logged_high THEN 'ok'
        ELSE 'mismatch' END AS status"""
    return daily_ranges.join(
        daily_prices, ["coin_id", "price_date"], "left"
    ).selectExpr("*", status_sql)


def preview_price_revisions(records: DataFrame, price_history: DataFrame) -> DataFrame:
    """Dry-run the upsert of ``records``, returning the action for each coin and date without modifying any data."""
    join_keys = ["coin_id", "price_date"]
    measures_sql = "struct(price_usd, market_cap_usd, volume_usd)"
    latest_records = records.groupBy(*join_keys).agg(
        expr("count(*) AS records"),
        expr(f"max_by({measures_sql}, struct(extracted_at, record_id)) AS incoming"),
    )
    return latest_records.join(
        price_history.selectExpr(*join_keys, f"{measures_sql} AS stored"),
        join_keys,
        "left",
    ).selectExpr(
        *join_keys,
        "records",
        "CASE WHEN stored IS NULL THEN 'insert' WHEN stored <=> incoming THEN 'unchanged' ELSE 'update' END AS action",
        "stored.price_usd AS old_price",
        "incoming.price_usd AS new_price",
        "try_divide(double(incoming.price_usd - stored.price_usd), double(stored.price_usd)) * 100 AS price_change_pct",
    )
