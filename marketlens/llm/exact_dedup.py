"""Exact deduplication using deterministic surrogate keys for text blocks.

See Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns in Strings, Trees and Arrays", 1972. Texts
are split into fixed-size blocks, which are sorted and assigned integer surrogate keys. Adjacent keys are then paired
and re-keyed, level by level, until one key remains per text. Two texts end with the same key at the same level if and
only if their bytes are equal, so equality does not rely on a digest and no shuffled row is longer than a block.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from marketlens.llm.batches import flat_map_rows
from marketlens.llm.documents import (
    left_join_results,
    document_key,
    select_one_per_key,
    text_bytes,
)
from marketlens.llm.naming import SURROGATE_KEY_BITS, with_surrogate_keys
from marketlens.operators.groups import with_group_aggregates
from marketlens.session import materialize

BLOCK_BYTES = 2048


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with its text's ``identity``, its group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Texts are compared byte for byte, treating null as empty. The row with the largest id in each group is kept. A row
    with a null id is kept only if all ids in its group are null, and ``keep_id`` is then null. Rows with the same id
    and text each count towards ``group_size`` and get the same result. Existing columns with the four output names are
    replaced, and empty input returns no rows.
    """
    return left_join_results(
        docs,
        document_key(id_column, text_column),
        _resolve_duplicates(docs, id_column, text_column, block_bytes),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return exactly one unchanged row per distinct text, chosen from those ``mark_exact_duplicates`` marks as kept."""
    dedup_results = _resolve_duplicates(docs, id_column, text_column, block_bytes)
    return select_one_per_key(
        docs, document_key(id_column, text_column), dedup_results.filter("kept")
    )


def _resolve_duplicates(
    docs: DataFrame, id_column: str, text_column: str, block_bytes: int
) -> DataFrame:
    content_ids = _assign_content_ids(docs, id_column, text_column, block_bytes)
    groups = with_group_aggregates(
        content_ids,
        ["identity"],
        spread_by="key",
        keep_id=(F.max, "key.id"),
        group_size=(F.sum, "repeats"),
    )
    return groups.selectExpr(
        "key", "identity", "keep_id", "group_size", "key.id <=> keep_id AS kept"
    )


def _assign_content_ids(
    docs: DataFrame, id_column: str, text_column: str, block_bytes: int
) -> DataFrame:
    """Return each document ``key`` with its content id (``identity``) and row count (``repeats``)."""
    key = document_key(id_column, text_column).alias("key")
    split_text = partial(_split_blocks, size=block_bytes)
    blocks = flat_map_rows(
        docs,
        text_bytes(text_column),
        [key],
        split_text,
        "width int, index int, symbol binary",
    )
    symbols = blocks.withColumn("repeats", lit(1).cast("long"))
    resolved_by_level = []
    while True:
        keyed = with_surrogate_keys(
            symbols,
            ["symbol"],
            ["key", "repeats", "width", "index"],
            spread_by=["key", "index"],
        )
        content_id = col("name") + (len(resolved_by_level) << SURROGATE_KEY_BITS)
        resolved_by_level.append(
            keyed.filter("width = 1").select(
                "key", content_id.alias("identity"), "repeats"
            )
        )
        unresolved = keyed.filter("width > 1")
        if unresolved.isEmpty():
            resolved = reduce(DataFrame.unionByName, resolved_by_level)
            return materialize(
                resolved.groupBy("key", "identity").agg(
                    F.sum("repeats").alias("repeats")
                )
            )
        symbols = _pair_adjacent_blocks(unresolved)


def _split_blocks(text: bytes, size: int) -> list[tuple[int, int, bytes]]:
    """Split ``text`` into (block count, index, block) tuples. An empty text produces one empty block."""
    starts = range(0, max(len(text), 1), size)
    return [
        (len(starts), index, text[start : start + size])
        for index, start in enumerate(starts)
    ]


def _pair_adjacent_blocks(keyed: DataFrame) -> DataFrame:
    """Pair adjacent surrogate keys into the next level's symbols. An unpaired last key is paired with null."""
    with_pair_index = keyed.selectExpr(
        "key",
        "(width + 1) div 2 AS width",
        "index div 2 AS pair",
        "index % 2 = 0 AS leads",
        "name",
        "repeats",
    )
    return with_pair_index.groupBy("key", "width", col("pair").alias("index")).agg(
        expr(
            "struct(max(if(leads, name, NULL)) AS first, max(if(leads, NULL, name)) AS second) AS symbol"
        ),
        expr("sum(repeats) FILTER (WHERE leads) AS repeats"),
    )
