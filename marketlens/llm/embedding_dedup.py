"""Detect near-duplicate embeddings: retrieve candidates by binary code, then verify them by exact cosine similarity.

Identical vectors collapse into one node. Each Hamming table indexes every node by one substring of its code (see
``quantisation``), and the members of a bucket are reranked by exact cosine similarity. A large bucket is split into
parts, and each pair of parts forms a tile. Matching pairs are never shuffled: a task emits only each node's link count
and a spanning forest, so a dense cluster adds computation but at most one output row per node in each tile.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from marketlens.llm.arrays import DisjointSets
from marketlens.llm.batches import distribute_package
from marketlens.llm.classes import join_components, salt_groups
from marketlens.llm.documents import left_join_results, row_key
from marketlens.llm.naming import with_surrogate_keys
from marketlens.llm.quantisation import fit_quantiser, l2_normalize
from marketlens.operators.components import connected_components
from marketlens.session import materialize

_NODES_PER_BUCKET = 32
_MIN_SUBSTRING_BITS = 4
_MAX_SUBSTRING_BITS = 24
_ROWS_PER_SHARD = 4096


def mark_embedding_duplicates(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    min_cosine: float = 0.93,
    recall: float = 0.99,
    sample_rows: int = 10_000,
    part_rows: int = 1024,
) -> DataFrame:
    """Annotate each row with its ``n_links`` to other rows, its ``component_id`` and a ``kept`` flag.

    Rows are linked if their labels and dimensions match and their double-precision cosine similarity is at least
    ``min_cosine``. There are no false positives. Recall is about ``recall`` at the threshold and higher for closer
    pairs. The quantiser is fitted on at most ``sample_rows`` hash-sampled distinct vectors, and every row is indexed.

    ``component_id`` is the smallest id in the row's connected component, or null if there is none, and a row is kept if
    that is its own id. A row is never linked if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows are linked to each other and get the same result. Existing columns with the three
    output names are replaced, and empty input returns no rows.
    """
    distribute_package(df.sparkSession)
    vector = col(vector_column)
    label = lit(0) if label_column is None else col(label_column)
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    key = row_key(id_column, is_valid, label, vector)

    candidates = df.filter(is_valid).select(
        key.alias("key"), label.alias("label"), vector.alias("vector")
    )
    keyed = with_surrogate_keys(
        candidates, ["label", "vector"], candidates.columns, ["key"]
    ).withColumnRenamed("name", "node")
    nodes = materialize(
        keyed.groupBy("node", "label", "vector").agg(count("*").alias("copies"))
    )
    links = _search_neighbors(nodes, min_cosine, recall, sample_rows, part_rows)

    duplicate_links = nodes.selectExpr("node", "copies - 1 AS n_links")
    degrees = (
        duplicate_links.unionByName(links.drop("root"))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    node_components = degrees.join(
        connected_components(links, "node", "root"), "node", "left"
    )
    clusters = join_components(keyed.select("key", "node").distinct(), node_components)
    marked = left_join_results(
        df, key, clusters.selectExpr("key", "n_links", "first.id AS component_id")
    )
    marked = marked.withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", id_column),
        }
    )
    return marked.withColumn("kept", col(id_column).eqNullSafe(col("component_id")))


def _search_neighbors(
    nodes: DataFrame, min_cosine: float, recall: float, sample_rows: int, part_rows: int
) -> DataFrame:
    """Return rows of a ``node``, a partial ``n_links`` count to other nodes' rows, and a connected ``root``."""
    label_stats = nodes.groupBy("label").agg(
        count("*").alias("n"), F.max(F.size("vector")).alias("width")
    )
    n_nodes, max_label_size, dim = label_stats.agg(
        F.sum("n"), F.max("n"), F.max("width")
    ).first()
    if not n_nodes:
        return nodes.selectExpr("node", "copies AS n_links", "node AS root")
    bits = min(
        max(
            math.ceil(math.log2(max_label_size / _NODES_PER_BUCKET)),
            _MIN_SUBSTRING_BITS,
        ),
        _MAX_SUBSTRING_BITS,
    )
    quantiser = fit_quantiser(
        _units(_sample_vectors(nodes, n_nodes, sample_rows), dim),
        min_cosine,
        recall,
        bits,
    )

    @arrow_udf("array<int>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(quantiser.substrings(_units(vectors, dim)).astype(np.int32)),
            pa.list_(pa.int32()),
        )

    encoded = materialize(
        nodes.withColumns({"width": F.size("vector"), "code": encode_vectors("vector")})
    )
    tiles = _assign_tiles(
        encoded, part_rows, n_shards=n_nodes * quantiser.tables // _ROWS_PER_SHARD + 1
    )
    links = tiles.groupBy("shard").applyInArrow(
        lambda shard: _rerank(shard, dim, min_cosine),
        "node long, n_links long, root long",
    )
    return materialize(links)


def _sample_vectors(nodes: DataFrame, n_nodes: int, size: int) -> pa.Array:
    """Sample at most ``size`` vectors, prefiltering by hash so that tasks do not each return ``size`` rows."""
    sample_hash = xxhash64("label", "vector")
    prefiltered = nodes.filter(
        pmod(sample_hash, lit(max(n_nodes // (2 * size + 64), 1))) == 0
    )
    return (
        prefiltered.orderBy(sample_hash)
        .limit(size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )


def _assign_tiles(encoded: DataFrame, part_rows: int, n_shards: int) -> DataFrame:
    """Replicate each node to its (``low`` part, ``high`` part) tiles per bucket. Unsplit buckets share a ``shard``."""
    bucket_columns = ["label", "width", "table", "substring"]
    entries = encoded.select(
        "node", "label", "width", posexplode("code").alias("table", "substring")
    )
    entries = salt_groups(entries, bucket_columns, "node", part_rows).join(
        encoded.drop("label", "width"), "node"
    )
    tiles = entries.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    tiles = tiles.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    tile_hash = xxhash64(*bucket_columns, "low", "high")
    shard = when(col("parts") > 1, tile_hash).otherwise(pmod(tile_hash, n_shards))
    return tiles.withColumn("shard", shard).drop("other", "parts")


def _rerank(shard: pa.Table, dim: int, min_cosine: float) -> pa.Table:
    nodes, node_idx = np.unique(shard["node"].to_numpy(), return_inverse=True)
    copies = shard["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    components = DisjointSets(len(nodes))
    for left, right in _find_similar_pairs(shard, dim, min_cosine):
        np.add.at(n_links, node_idx[left], copies[right])
        np.add.at(n_links, node_idx[right], copies[left])
        components.join(node_idx[left], node_idx[right])
    return pa.table(
        {"node": nodes, "n_links": n_links, "root": nodes[components.root]}
    ).filter(n_links > 0)


def _find_similar_pairs(
    shard: pa.Table, dim: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs per tile. A pair colliding in several tables counts only in the first."""
    unit_vectors = _units(shard["vector"].combine_chunks(), dim)
    part = shard["part"].to_numpy()
    codes = shard["code"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
    indexed = shard.append_column("row", [np.arange(len(shard))])
    tiles = indexed.group_by(
        ["label", "width", "table", "substring", "low", "high"], use_threads=False
    )
    for tile in tiles.aggregate([("row", "list")]).to_pylist():
        members = np.array(tile["row_list"])
        left = members[part[members] == tile["low"]]
        right = members[part[members] == tile["high"]]
        is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if tile["low"] == tile["high"]:
            is_match &= left[:, None] < right
        if is_match.any():
            for earlier_codes in codes.T[: tile["table"]]:
                is_match &= earlier_codes[left, None] != earlier_codes[right]
            left_idx, right_idx = np.nonzero(is_match)
            yield left[left_idx], right[right_idx]


def _units(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert a list array to a matrix of double-precision unit vectors, zero-padding shorter vectors to ``dim``."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return l2_normalize(matrix)
