"""Pack tokenized documents into training sequences with the sum-of-squares bin packing algorithm.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006, and Ding et al., "Fewer Truncations Improve
Language Modeling", 2024. Let N(g) be the number of open sequences with a gap (remaining capacity) of exactly g tokens.
Each piece is placed to minimise the sum of N(g) squared, which keeps gaps of every size available for later pieces to
fill exactly.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from marketlens.llm.batches import distribute_package, flat_map_rows
from marketlens.llm.documents import left_join_results, temp_column_name, text_bytes
from marketlens.llm.text_encoder import text_encoder
from marketlens.llm.tokens import (
    WORD_CACHE_SIZE,
    TOKEN_DTYPE,
    Vocabulary,
    packed,
    broadcast_vocabulary,
)
from marketlens.session import materialize

SEQUENCE_TOKENS = 4096

_INFEASIBLE_COST = 1 << 30


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
    cached_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Tokenize each text, append the EOS token ``end_id``, and split the result every ``capacity`` tokens.

    Returns one row per piece with the document id, the zero-based ``piece`` index, the ``start`` token offset in the
    document, the ``length`` and the packed ``ids``. Other input columns are dropped. A null or empty text yields only
    the EOS token. Each row is treated as a separate document regardless of its id, so duplicate rows produce duplicate
    pieces. Empty input returns no rows.

    Each worker caches the token ids of up to ``cached_words`` words, trading memory for speed with no effect on output.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    tokenize = partial(
        _tokenize_to_pieces,
        vocabulary=vocabulary,
        end=packed([end_id]),
        capacity=capacity,
        cached_words=cached_words,
    )
    return flat_map_rows(
        docs,
        text_bytes(text_column),
        [id_column],
        tokenize,
        "piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, so that each sequence is filled contiguously from 0.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, and each shard is packed by one task using
    only the lengths. Duplicate rows are separate pieces, and ties go to the smallest gap. A ``length`` that is null or
    outside 1 to ``capacity`` raises an error. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    distribute_package(pieces.sparkSession)
    row_id_column = temp_column_name()
    # Materialize the row ids before using them, so a task retry cannot change them.
    indexed = materialize(
        pieces.withColumn(row_id_column, monotonically_increasing_id())
    )
    shard = pmod(xxhash64(row_id_column), lit(indexed.count() // shard_pieces + 1))
    lengths = indexed.select(
        shard.alias("shard"), col(row_id_column).alias("key"), "length"
    )

    def pack(shard_lengths: pa.Table) -> pa.Table:
        return _pack_shard(shard_lengths, capacity)

    assignments = lengths.groupBy("shard").applyInArrow(
        pack, "key long, sequence_id long, offset long"
    )
    return left_join_results(indexed, col(row_id_column), assignments).drop(
        row_id_column
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the start ``offsets`` of its pieces."""
    grouped = assigned_pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids"
    )
    return grouped.selectExpr("sequence_id", ids_expr, "pieces.offset AS offsets")


def pack_sum_of_squares(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Pack ``lengths`` in the given order and return a (sequence, offset) assignment for each."""
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares from removing or adding a sequence at each gap. New and full sequences do not count.
    removal_cost = np.full(capacity + 1, _INFEASIBLE_COST, np.int32)
    insertion_cost = np.ones(capacity + 1, np.int32)
    removal_cost[capacity] = insertion_cost[0] = 0
    assignments, num_sequences = [], 0
    for length in lengths:
        new_gap = int(
            np.argmin(removal_cost[length:] + insertion_cost[: capacity + 1 - length])
        )
        gap = new_gap + length
        sequence_id = num_sequences if gap == capacity else sequences_by_gap[gap].pop()
        num_sequences += gap == capacity
        sequences_by_gap[new_gap].append(sequence_id)
        assignments.append((sequence_id, capacity - gap))
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(sequences_by_gap[changed_gap])
            removal_cost[changed_gap], insertion_cost[changed_gap] = (
                1 - 2 * count if count else _INFEASIBLE_COST
            ), 1 + 2 * count
    return assignments


def pack_with_refinement(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence ids and offsets for ``lengths``, which are expected in descending order.

    Sum-of-squares packing leaves some sequences underfilled when the input ends. Their pieces are repacked with the
    same algorithm until the number of sequences stops decreasing.
    """
    sequence_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    while len(
        repack_indices := np.flatnonzero(
            np.bincount(sequence_ids, lengths)[sequence_ids] < capacity
        )
    ):
        underfilled_ids = np.unique(sequence_ids[repack_indices])
        local_ids, new_offsets = np.array(
            pack_sum_of_squares(lengths[repack_indices].tolist(), capacity)
        ).T
        if local_ids.max() + 1 >= len(underfilled_ids):
            break
        sequence_ids[repack_indices], offsets[repack_indices] = (
            underfilled_ids[local_ids],
            new_offsets,
        )
    return sequence_ids, offsets


def _pack_shard(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by([("length", "descending"), ("key", "ascending")])
    lengths = pieces["length"].to_numpy()
    if pieces["length"].null_count or lengths[0] > capacity or lengths[-1] < 1:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    sequence_ids, offsets = pack_with_refinement(lengths, capacity)
    base_id = pieces["shard"][0].as_py() << 32
    return pa.table(
        {"key": pieces["key"], "sequence_id": base_id + sequence_ids, "offset": offsets}
    )


def _tokenize_to_pieces(
    text: bytes, vocabulary: Vocabulary, end: bytes, capacity: int, cached_words: int
) -> list[tuple[int, int, int, bytes]]:
    ids = np.frombuffer(text_encoder(vocabulary, cached_words)(text) + end, TOKEN_DTYPE)
    pieces = (ids[start : start + capacity] for start in range(0, len(ids), capacity))
    return [
        (index, index * capacity, len(piece), piece.tobytes())
        for index, piece in enumerate(pieces)
    ]
