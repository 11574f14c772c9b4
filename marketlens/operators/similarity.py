"""Cosine similarity search over unit vectors, using locality-sensitive hashing (LSH) to avoid comparing all pairs.

Random hyperplanes hash the vectors into buckets in several independent bands (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002). Vectors in the same bucket are compared exactly by matrix multiplication
within a task, so only matching pairs are emitted. Oversized buckets are split into tiles across tasks, never truncated.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, posexplode_outer

from marketlens.operators.groups import with_group_aggregate
from marketlens.session import materialize

# Comparing vectors is much cheaper than shuffling them, so buckets of a few hundred outperform more, finer bands.
BUCKET_SIZE = 256
TILE_SIZE = 2048


def choose_lsh_parameters(
    num_vectors: int, threshold: float, miss_rate: float, bucket_size: int
) -> tuple[int, int]:
    """Return (bands, hyperplanes per band) such that the false negative rate at ``threshold`` is at most ``miss_rate``."""
    num_planes = max(1, math.ceil(math.log2(max(num_vectors, 1) / bucket_size)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    ), num_planes


def find_similar_pairs(
    df: DataFrame,
    key: str,
    vector_col: str,
    dim: int,
    threshold: float,
    miss_rate: float = 0.002,
    bucket_size: int = BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find distinct pairs of string keys (``first`` < ``second``) whose exact ``cosine`` is at least ``threshold``."""
    vectors = materialize(df.selectExpr(f"{key} AS key", f"{vector_col} AS vector"))
    num_bands, num_planes = choose_lsh_parameters(
        vectors.count(), threshold, miss_rate, bucket_size
    )
    normals = np.random.default_rng(seed).standard_normal((num_bands, dim, num_planes))
    bucketed = vectors.select(
        "*", posexplode_outer(_lsh_buckets("vector", normals)).alias("band", "bucket")
    )
    bucketed = with_group_aggregate(
        bucketed, ["band", "bucket"], "crowd", F.sum, lit(1), spread_by="key"
    )
    pairs = _group_into_tiles(bucketed, tile_size).applyInArrow(
        _make_tile_comparator(normals, threshold), "a string, b string, cosine double"
    )
    return pairs.selectExpr(
        "least(a, b) AS first",
        "greatest(a, b) AS second",
        "least(cosine, 1D) AS cosine",
    )


def _group_into_tiles(bucketed: DataFrame, tile_size: int) -> GroupedData:
    """Split each bucket into blocks of about ``tile_size`` vectors and group them into one tile per pair of blocks."""
    return (
        bucketed.withColumn("blocks", expr(f"ceil(crowd / {tile_size})"))
        .selectExpr(
            "*",
            "pmod(xxhash64(key), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "*",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
        .drop("crowd", "blocks", "other")
        .groupBy("band", "bucket", "low_block", "high_block")
    )


def _make_tile_comparator(
    normals: np.ndarray, threshold: float
) -> Callable[[tuple, pa.Table], pa.Table]:
    """Build a function that finds a tile's similar pairs. Each pair is emitted once, in the first band it collides in."""

    def compare_tile(tile_key: tuple, tile: pa.Table) -> pa.Table:
        band, _, low_block, high_block = (part.as_py() for part in tile_key)
        vectors = (
            tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        low_idx, high_idx = (
            np.flatnonzero(tile["block"].to_numpy() == block)
            for block in (low_block, high_block)
        )
        cosines = vectors[low_idx] @ vectors[high_idx].T
        is_similar = cosines >= threshold
        i, j = np.nonzero(
            np.triu(is_similar, 1) if low_block == high_block else is_similar
        )
        for band_normals in normals[:band]:
            if len(i) == 0:
                break
            buckets = (vectors @ band_normals > 0) @ (
                1 << np.arange(band_normals.shape[1])
            )
            no_collision = buckets[low_idx[i]] != buckets[high_idx[j]]
            i, j = i[no_collision], j[no_collision]
        return pa.table(
            {
                "a": tile["key"].take(low_idx[i]),
                "b": tile["key"].take(high_idx[j]),
                "cosine": cosines[i, j],
            }
        )

    return compare_tile


def _lsh_buckets(vector_col: str, normals: np.ndarray) -> Column:
    """Hash each vector to one bucket per band, using one sign bit per hyperplane."""
    num_bands, dim, num_planes = normals.shape

    @arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(-1, dim)
        buckets = np.stack(
            [(matrix @ band > 0) @ (1 << np.arange(num_planes)) for band in normals],
            axis=1,
        )
        return pa.FixedSizeListArray.from_arrays(buckets.ravel(), num_bands).cast(
            pa.list_(pa.int64())
        )

    return hash_vectors(vector_col)
