"""Temporary warehouses for running a job against a directory of tables or another warehouse without modifying it."""

from pyspark.sql import SparkSession

from marketlens.session import create_work_folder
from marketlens.sources import files
from marketlens.sources.folder import Source, table_path
from marketlens.sources.warehouse import Warehouse
from marketlens.tables import Table

_BYTES_PER_BUCKET = 4 << 30
_MAX_BUCKETS = 1024


def create_workspace(spark: SparkSession, source: Source, *tables: Table) -> Warehouse:
    """Create a warehouse on shared storage, initialized with ``tables`` from ``source`` without copying data.

    The warehouse is not expected to grow, so its bucket count is sized for the current source data.
    """
    if isinstance(source, Warehouse):
        num_buckets = source.buckets
        table_sources = {table: source.open(table) for table in tables}
    else:
        num_buckets = min(
            files.total_bytes(spark, source) // _BYTES_PER_BUCKET + 1, _MAX_BUCKETS
        )
        table_sources = {table: table_path(source, table) for table in tables}
    warehouse = Warehouse(spark, create_work_folder(spark), num_buckets)
    warehouse.create(*tables, adopting=table_sources)
    return warehouse
