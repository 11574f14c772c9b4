"""Remove passages that also occur in an earlier document, using a distributed suffix array over the corpus.

See Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022. Suffixes that start with the same
window of ``min_bytes`` bytes are adjacent in a suffix array, so a single scan finds each window's minimum document id.

The corpus does not fit on one machine, so the array is sharded. Each suffix is assigned to a shard by the anchor of its
first window (see ``chunks``). Suffixes that share an anchor are shuffled as one text segment rather than individually.

1. Documents are hash-partitioned into chunks, and their anchor hashes are counted across the corpus.
2. Each chunk routes its segments to their shards, skipping those with a unique anchor since they cannot match anything.
3. Each shard sorts its suffixes blockwise (see ``suffix_sort``) and reports windows that also occur under a smaller id.
4. Each chunk removes the reported windows from its documents.

Hashes are only used for routing. All matches are determined by comparing bytes, so the result is exact.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from marketlens.llm.arrays import concat_ranges
from marketlens.llm.batches import distribute_package
from marketlens.llm.chunks import Chunk, count_anchor_positions
from marketlens.llm.documents import text_bytes
from marketlens.llm.parcels import (
    MESSAGE_SCHEMA,
    deserialize_messages,
    serialize_messages,
)
from marketlens.llm.suffix_sort import SuffixSorter

_MIN_WINDOW_BYTES = 16
_SEGMENTS_PER_BATCH = 1 << 17
_ANCHOR_COUNT_DTYPE = np.dtype([("hash", "u4"), ("count", "u4")])
_RUN_DTYPE = np.dtype([("start", "u4"), ("count", "u4")])
_RESULT_SCHEMA = "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"


class _AnchorFrequency(IntEnum):
    ONCE = 0
    REPEATED = 1
    CROWDED = 2


def deduplicate_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 50,
    chunk_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row with its id, ``n_bytes``, the maximal ``removed`` byte spans (``start``, ``end``), and
    ``kept_bytes``, which may contain partial multi-byte characters. Other input columns are dropped.

    Matches never cross document boundaries and are computed on the original input. Null texts are treated as empty.
    Rows with the same id are not deduplicated against each other, so duplicate rows get the same result. Null ids sort
    last. Empty input returns no rows.

    Each task holds about ``chunk_bytes`` of text, or a single longer document. A duplicated passage is sent to its
    shard only once per chunk, so for a very large corpus set ``chunk_bytes`` as high as memory allows.
    """
    if min_bytes < _MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {_MIN_WINDOW_BYTES}.")
    distribute_package(docs.sparkSession)
    texts = docs.select(
        col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("data")
    )
    n_chunks = (texts.agg(F.sum(length("data"))).first()[0] or 0) // chunk_bytes + 1
    chunks = texts.withColumn(
        "chunk", pmod(xxhash64("id", "data"), lit(n_chunks))
    ).groupBy("chunk")
    skew_threshold = chunk_bytes // min_bytes + 2

    anchor_counts = chunks.applyInArrow(
        lambda rows: _count_anchors(Chunk(rows), min_bytes, n_chunks), MESSAGE_SCHEMA
    )
    frequencies = anchor_counts.groupBy("receiver").applyInArrow(
        lambda messages: _classify_anchors(messages, skew_threshold), MESSAGE_SCHEMA
    )
    segments = chunks.cogroup(frequencies.groupBy("receiver")).applyInArrow(
        lambda rows, messages: _route_segments(
            Chunk(rows), messages, min_bytes, n_chunks
        ),
        MESSAGE_SCHEMA,
    )
    duplicates = segments.groupBy("receiver").applyInArrow(
        lambda messages: _find_shard_duplicates(messages, min_bytes), MESSAGE_SCHEMA
    )
    deduplicated = chunks.cogroup(duplicates.groupBy("receiver")).applyInArrow(
        lambda rows, messages: _remove_spans(Chunk(rows), messages, min_bytes),
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumnRenamed("id", id_column)


def _compute_shard_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return 64-bit keys with the shard id in the high half and the low 32 bits of the hash in the low half."""
    return ((hashes >> 32) % n_shards << 32 | hashes & 0xFFFFFFFF).astype(np.int64)


def _count_anchors(chunk: Chunk, window: int, n_shards: int) -> pa.Table:
    _, _, anchors = chunk.anchored_runs(window)
    shard_keys, counts = np.unique(
        _compute_shard_keys(anchors, n_shards), return_counts=True
    )
    return serialize_messages(
        chunk.number,
        shard_keys >> 32,
        _build_records(_ANCHOR_COUNT_DTYPE, hash=shard_keys, count=counts),
    )


def _classify_anchors(messages: pa.Table, skew_threshold: int) -> pa.Table:
    """Reply to each anchor count with an ``_AnchorFrequency``. Hash collisions only cause extra comparisons later."""
    senders, anchor_counts = deserialize_messages(messages, _ANCHOR_COUNT_DTYPE)
    _, anchor_indices = np.unique(anchor_counts["hash"], return_inverse=True)
    frequency = np.digitize(
        np.bincount(anchor_indices, anchor_counts["count"])[anchor_indices],
        [2, skew_threshold],
    )
    return serialize_messages(
        messages["receiver"][0].as_py(), senders, frequency.astype(np.uint8)
    )


def _route_segments(
    chunk: Chunk, messages: pa.Table, window: int, n_shards: int
) -> pa.Table:
    starts, counts, anchors = chunk.anchored_runs(window)
    _, anchor_indices = np.unique(
        _compute_shard_keys(anchors, n_shards), return_inverse=True
    )
    frequency = deserialize_messages(messages, np.uint8)[1][anchor_indices]
    is_repeated = frequency == _AnchorFrequency.REPEATED
    is_hot = frequency == _AnchorFrequency.CROWDED

    # A hot anchor would send all its segments to one shard. Route each of its windows by its own hash to avoid skew.
    hot_starts = concat_ranges(starts[is_hot], counts[is_hot])
    starts, counts = np.append(starts[is_repeated], hot_starts), np.append(
        counts[is_repeated], np.ones_like(hot_starts)
    )
    shards = (
        _compute_shard_keys(
            np.append(anchors[is_repeated], chunk.hashes(hot_starts, window)), n_shards
        )
        >> 32
    )

    batches = [
        slice(offset, offset + _SEGMENTS_PER_BATCH)
        for offset in range(0, len(starts) + 1, _SEGMENTS_PER_BATCH)
    ]
    return pa.concat_tables(
        _serialize_segments(chunk, starts[batch], counts[batch], shards[batch], window)
        for batch in batches
    )


def _serialize_segments(
    chunk: Chunk,
    starts: np.ndarray,
    counts: np.ndarray,
    shards: np.ndarray,
    window: int,
) -> pa.Table:
    """Serialize segments, sending only the copies with the minimum document id to their shard.

    The other copies are already known to be duplicates and are sent to a negative receiver id.
    """
    dtype = _segment_dtype(window)
    text = chunk.substrings(starts, counts + window - 1, dtype["text"].itemsize)
    segments = _build_records(
        dtype, text=text, count=counts, start=starts, owner=chunk.owners(starts)
    )
    group_ids, _, min_doc_ids = _group_identical_segments(segments)
    return serialize_messages(
        chunk.number,
        np.where(segments["owner"] > min_doc_ids[group_ids], -1 - chunk.number, shards),
        segments,
    )


def _find_shard_duplicates(messages: pa.Table, window: int) -> pa.Table:
    """Send each chunk the runs of its windows that also occur in a document with a smaller id."""
    shard = messages["receiver"][0].as_py()
    senders, segments = deserialize_messages(messages, _segment_dtype(window))
    if shard < 0:
        return serialize_messages(
            shard,
            senders,
            _build_records(
                _RUN_DTYPE, start=segments["start"], count=segments["count"]
            ),
        )

    group_ids, first_indices, min_doc_ids = _group_identical_segments(segments)
    window_min_ids = _min_doc_id_per_window(
        segments[first_indices], min_doc_ids, window
    )
    is_duplicate = np.column_stack(
        [column[group_ids] < segments["owner"] for column in window_min_ids.T]
    )
    rows, bounds = np.nonzero(np.diff(is_duplicate, prepend=False, append=False))
    runs = _build_records(
        _RUN_DTYPE,
        start=segments["start"][rows[::2]] + bounds[::2],
        count=bounds[1::2] - bounds[::2],
    )
    return serialize_messages(shard, senders[rows[::2]], runs)


def _min_doc_id_per_window(
    segments: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return, for each window of each segment, the minimum document id among suffixes that start with that window."""
    counts = segments["count"].astype(np.int64)
    lengths = counts + window - 1
    max_windows = count_anchor_positions(window)
    sorter = SuffixSorter(
        segments["text"][np.arange(window + max_windows - 1) < lengths[:, None]]
    )
    positions = concat_ranges(np.cumsum(lengths) - lengths, counts)
    min_ids = np.repeat(doc_ids, counts)
    for bucket in sorter.buckets(positions):
        same_as_previous = sorter.agree(
            positions[bucket[:-1]], positions[bucket[1:]], window
        )
        group_starts = np.flatnonzero(np.append(True, ~same_as_previous))
        min_ids[bucket] = np.repeat(
            np.minimum.reduceat(min_ids[bucket], group_starts),
            np.diff(group_starts, append=len(bucket)),
        )
    by_segment = np.full((len(segments), max_windows), np.iinfo(np.int64).max)
    by_segment[np.arange(max_windows) < counts[:, None]] = min_ids
    return by_segment


def _remove_spans(chunk: Chunk, messages: pa.Table, window: int) -> pa.Table:
    _, runs = deserialize_messages(messages, _RUN_DTYPE)
    runs = runs[np.argsort(runs["start"])]
    starts = runs["start"].astype(np.int64)
    ends, doc_indices = starts + runs["count"] + window - 1, chunk.document_at(starts)
    is_boundary = np.ones(len(runs) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts, ends, doc_indices = (
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
        doc_indices[is_boundary[:-1]],
    )

    spans = pa.StructArray.from_arrays(
        [offsets - chunk.borders[doc_indices] for offsets in (starts, ends)],
        ["start", "end"],
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(chunk.borders)))
    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(chunk.data)
    )
    kept_bytes = chunk.data[
        np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    ]
    kept_offsets = chunk.borders - np.append(0, np.cumsum(ends - starts))[span_offsets]
    return pa.table(
        {
            "id": chunk.ids,
            "n_bytes": np.diff(chunk.borders),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept_bytes": pa.array(
                [text.tobytes() for text in np.split(kept_bytes, kept_offsets[1:-1])],
                pa.binary(),
            ),
        }
    )


def _segment_dtype(window: int) -> np.dtype:
    """Return the dtype for a run of windows: zero-padded text, window count, offset in the chunk and document id."""
    width = window + count_anchor_positions(window) - 1
    return np.dtype(
        [
            ("text", "u1", (width,)),
            ("count", np.min_scalar_type(width)),
            ("start", "u4"),
            ("owner", "i8"),
        ]
    )


def _group_identical_segments(
    segments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group segments by content. Return each segment's group id, and each group's first index and min document id."""
    content = np.column_stack([segments["text"], segments["count"]])
    rows = content.view(f"V{content.shape[1] * content.itemsize}").ravel()
    _, first_indices, group_ids = np.unique(
        rows, return_index=True, return_inverse=True
    )
    min_doc_ids = segments["owner"][first_indices]
    np.minimum.at(min_doc_ids, group_ids, segments["owner"].copy())
    return group_ids, first_indices, min_doc_ids


def _build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields["count"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
