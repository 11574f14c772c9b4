"""Build document keys that tolerate duplicate or null ids, and join results back to the input rows."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)


def text_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def row_key(id_column: str, *content_columns: Column | str) -> Column:
    """Build a non-null struct key that is equal for rows with the same ``id`` and content. It sorts by id, nulls last.

    The key depends only on the row, so it is deterministic across task retries.
    """
    key = struct(isnull(id_column), id_column, xxhash64(*content_columns))
    return key.cast("struct<anonymous: boolean, id: bigint, variant: bigint>")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document's ``row_key`` from its id and text."""
    return row_key(id_column, coalesce(text_column, lit("")))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def left_join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``. Unmatched rows get nulls."""
    join_key = temp_column_name()
    results = results.withColumnRenamed("key", join_key)
    result_columns = [name for name in results.columns if name != join_key]
    return (
        df.withColumn(join_key, key)
        .drop(*result_columns)
        .join(results, join_key, "left")
        .drop(join_key)
    )


def select_one_per_key(
    df: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return exactly one row for each ``key`` in ``selected_keys``, breaking ties by a hash of the whole row.

    Duplicates are pruned before the shuffle, and the join reuses that shuffle.
    """
    join_key = temp_column_name()
    rank_column = temp_column_name()
    window = Window.partitionBy(join_key).orderBy(xxhash64(struct("*").cast("string")))
    deduped = df.withColumn(join_key, key).withColumn(
        rank_column, row_number().over(window)
    )
    deduped = deduped.filter(col(rank_column) == 1)
    return deduped.join(
        selected_keys.select(col("key").alias(join_key)), join_key, "left_semi"
    ).drop(join_key, rank_column)
