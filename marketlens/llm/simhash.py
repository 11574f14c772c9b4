"""Near-duplicate detection using SimHash fingerprints indexed in BK-trees.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002, and Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling", 2007.

A single tree over all fingerprints would not fit on one machine, and every query would traverse much of it. However,
fingerprints within a small Hamming distance match exactly on some blocks of bits. Each combination of blocks and their
value therefore defines a bucket with its own tree. Buckets are hash-partitioned into shards, and each fingerprint is
only looked up in the trees of its own buckets, with no loss of recall.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from marketlens.llm.arrays import DisjointSets
from marketlens.llm.batches import make_row_udf, distribute_package
from marketlens.llm.bk_forest import Forest
from marketlens.llm.classes import join_components, salt_groups
from marketlens.llm.documents import (
    left_join_results,
    document_key,
    select_one_per_key,
    text_bytes,
)
from marketlens.operators.components import connected_components
from marketlens.session import materialize

SEED = 42

_FINGERPRINT_BITS = 64
_SHINGLES_PER_BATCH = 1 << 15
_NODES_PER_BUCKET = 256
_BYTES_PER_NODE = 8 * len(Forest._fields)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long column.

    The text is split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the XXH64 hash of more
    than half the shingles, counting duplicates. A text shorter than ``shingle_words`` words forms a single shingle, and
    a text with no words has fingerprint zero.
    """
    return make_row_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "long"
    )(text_bytes(text))


def mark_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``kept`` columns to every row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. ``component_id`` is the smallest id
    in the connected component, or null if all its ids are null. The document with that id is kept. Ties between
    different texts with the same id are broken by hash, and rows with the same id and text get the same result.

    Null and blank texts have fingerprint zero and are matched like any other. Existing columns with these three names
    are overwritten, and empty input returns no rows.
    """
    results = _resolve_duplicates(docs, id_column, text_column, shingle_words, radius)
    return left_join_results(docs, document_key(id_column, text_column), results)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Return exactly one unmodified row per component, chosen from those that ``mark_near_duplicates`` keeps."""
    results = _resolve_duplicates(docs, id_column, text_column, shingle_words, radius)
    return select_one_per_key(
        docs, document_key(id_column, text_column), results.filter("kept")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    max_shard_nodes: int = 1 << 15,
    max_broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return edges (``left``, ``right``) that give the same components as all ``fingerprint`` pairs within ``radius``.

    A skewed shard with more than ``max_shard_nodes`` nodes, e.g. from a large cluster of near-duplicates, is split into
    parts with their own trees, and each pair of parts is searched separately. The trees are broadcast if their
    estimated size is at most ``max_broadcast_bytes``. Otherwise a regular join sends each to the tasks that probe it.
    """
    distribute_package(fingerprints.sparkSession)
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    n_fingerprints = distinct.count()
    masks = build_bucket_masks(radius, n_fingerprints)
    n_nodes = n_fingerprints * len(masks)
    forests = materialize(
        _build_forests(
            distinct, masks, 2 * n_nodes // max_shard_nodes + 1, max_shard_nodes
        )
    )

    trees = forests.select("shard", "part", struct(*Forest._fields).alias("forest"))
    if n_nodes * _BYTES_PER_NODE <= max_broadcast_bytes:
        trees = broadcast(trees)
    probes = forests.selectExpr(
        "shard", "explode(sequence(0, part)) AS part", "buckets", "fingerprints"
    )
    return probes.join(trees, ["shard", "part"]).mapInArrow(
        partial(_search_forests, radius=radius), "left long, right long"
    )


def build_bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return bit masks, as longs, such that any two fingerprints within ``radius`` match under at least one mask.

    The bits are split into blocks, and each mask omits ``radius`` of them. More blocks give more, but wider, masks, so
    the block count is chosen to keep buckets small for ``n_fingerprints`` random fingerprints. This choice does not
    affect which fingerprints are connected.
    """
    target_bits = min(
        math.log2(max(n_fingerprints / _NODES_PER_BUCKET, 1)), _FINGERPRINT_BITS / 2
    )
    n_blocks = max(
        radius + 1,
        math.ceil(radius * _FINGERPRINT_BITS / (_FINGERPRINT_BITS - target_bits)),
    )
    blocks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            _FINGERPRINT_BITS * k // n_blocks for k in range(n_blocks + 1)
        )
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_blocks - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _resolve_duplicates(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int, radius: int
) -> DataFrame:
    key = document_key(id_column, text_column)
    fingerprint = simhash(text_column, shingle_words)
    members = materialize(
        docs.select(key.alias("key"), fingerprint.alias("node")).distinct()
    )
    edges = find_spanning_edges(members.selectExpr("node AS fingerprint"), radius)
    components = join_components(members, connected_components(edges, "left", "right"))
    return components.selectExpr(
        "key", "node AS fingerprint", "first.id AS component_id", "key = first AS kept"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def _build_forests(
    fingerprints: DataFrame, masks: list[int], n_shards: int, max_shard_nodes: int
) -> DataFrame:
    """Build one ``Forest`` per ``shard`` and ``part``, each stored as a row of array columns."""
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    nodes = fingerprints.select("fingerprint", explode(array(*buckets)).alias("bucket"))
    nodes = salt_groups(
        nodes.withColumn("shard", pmod("bucket", n_shards)),
        ["shard"],
        "fingerprint",
        max_shard_nodes,
    )
    forest_schema = ", ".join(f"{name} array<long>" for name in Forest._fields)
    return nodes.groupBy("shard", "part").applyInArrow(
        _build_partition_forest, f"shard long, part long, {forest_schema}"
    )


def _build_partition_forest(nodes: pa.Table) -> pa.Table:
    forest = Forest.grow(nodes["bucket"].to_numpy(), nodes["fingerprint"].to_numpy())
    arrays = {name: [values] for name, values in forest._asdict().items()}
    return pa.table({"shard": nodes["shard"][:1], "part": nodes["part"][:1], **arrays})


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's forest for its probes, emitting at most one edge per fingerprint however many pairs match."""
    for batch in batches:
        for forest_struct, buckets, probes in zip(
            batch["forest"], batch["buckets"], batch["fingerprints"]
        ):
            forest = Forest(
                *(forest_struct[name].values.to_numpy() for name in Forest._fields)
            )
            probes = probes.values.to_numpy()
            values, value_indices = np.unique(
                np.concatenate([probes, forest.fingerprints]), return_inverse=True
            )
            components = DisjointSets(len(values))
            for probe, node in forest.search(buckets.values.to_numpy(), probes, radius):
                components.join(value_indices[probe], value_indices[len(probes) + node])
            roots = values[components.root]
            yield pa.record_batch(
                {"left": values[values != roots], "right": roots[values != roots]}
            )
