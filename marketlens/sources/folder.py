"""Read tables from a plain folder, where each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.warehouse import Warehouse
from marketlens.tables import Table

# The source of a query's tables: either a plain folder path or a warehouse.
Source = str | Warehouse


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    if isinstance(source, Warehouse):
        return source.read(table)
    return spark.read.schema(table.schema).parquet(table_path(source, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, processing at most ``files_per_batch`` files per micro-batch."""
    # The file stream source rejects a single-file path, but accepts a glob pattern that matches it.
    pattern = f"{data_dir}/{{{table.name}.parquet}}"
    # The default maxFileAge would skip files that arrive with a modification time more than a week old.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(table.schema).parquet(pattern)
