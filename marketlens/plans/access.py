"""Read-only queries against a live warehouse, given only its location."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlens.analytics.polls import history_requests
from marketlens.catalog import discover_queries
from marketlens.plans.marts import name_tables, publish_warehouse_views
from marketlens.sources.warehouse import Warehouse
from marketlens.tables import MARKET_LOG, PRICE_HISTORY, RAW_TABLES

HISTORY_REQUESTS = "history_requests"

_ANALYSIS_PACKAGES = ("models", "reports", "quality", "analytics", "learning")


def run_sql(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query against the current state of the raw tables, snapshot, marts and five views."""
    warehouse = Warehouse(spark, warehouse_dir)
    name_tables(warehouse)
    if all(map(warehouse.has, RAW_TABLES)):
        publish_warehouse_views(warehouse)
    return spark.sql(query)


def analysis_names() -> list[str]:
    return sorted([HISTORY_REQUESTS, *discover_queries(*_ANALYSIS_PACKAGES)])


def analyse(
    spark: SparkSession, warehouse_dir: str, name: str, run_at: datetime
) -> DataFrame:
    """Run one of ``analysis_names`` on the stored tables. Raise ``LookupError`` if it requires landing data."""
    warehouse = Warehouse(spark, warehouse_dir)
    if name == HISTORY_REQUESTS:
        return history_requests(
            warehouse.read(MARKET_LOG), warehouse.read(PRICE_HISTORY), run_at
        )
    return discover_queries(*_ANALYSIS_PACKAGES)[name](spark, warehouse)
