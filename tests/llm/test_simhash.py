"""Test SimHash fingerprints against a reference implementation and BK-tree search against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from marketlens.llm import bk_forest, queries
from marketlens.llm.bk_forest import Forest, hamming
from marketlens.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    mark_near_duplicates,
    find_spanning_edges,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    component_ids,
    documents,
    random_text,
    with_conflicting_columns,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_dedup(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    components = component_ids(
        ids,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3,
    )
    return zip(ids, (f"{value:016x}" for value in fingerprints), components)


def make_near_duplicate_fingerprints(count: int) -> np.ndarray:
    """Each is an earlier one with one to five bits flipped, so many pairs lie just inside or outside a radius of 3."""
    rng, values = random.Random(1), [0, 2**64 - 1]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(values, np.uint64).view(np.int64))


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert_same_rows(
        queries.near_duplicate_documents(spark, sample_dir).drop("kept"),
        brute_force_dedup(sample_texts),
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    marked_df = mark_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    actual_df = marked_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert_same_rows(actual_df, brute_force_dedup(EDGE_CASE_ROWS))
    assert_columns_preserved(marked_df, ["fingerprint", "component_id", "kept"])


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = random_text(1, 5000)
    rows = [
        (2, text),
        (2, text),
        (2, f"{text} more"),
        (None, f"{text} end"),
        (9, "own"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 9]


@pytest.mark.parametrize("operator", [mark_near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("shard_nodes", "broadcast_bytes"), [(1 << 15, 1 << 20), (16, 1 << 20), (16, 0)]
)
def test_connected_components_match_brute_force_regardless_of_sharding(
    spark, shard_nodes, broadcast_bytes
):
    values = make_near_duplicate_fingerprints(400).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = {
        frozenset(row)
        for row in find_spanning_edges(
            fingerprints_df, 3, shard_nodes, broadcast_bytes
        ).collect()
    }
    actual = component_ids(
        values, lambda left, right: {values[left], values[right]} in edges
    )
    assert actual == component_ids(
        values,
        lambda left, right: ((values[left] ^ values[right]) % 2**64).bit_count() <= 3,
    )


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_forest_search_returns_exactly_the_pairs_within_radius(radius):
    values = make_near_duplicate_fingerprints(500)
    forest = Forest.grow(values % 3, values)
    pairs = [
        pair
        for batch in forest.search(forest.buckets, forest.fingerprints, radius)
        for pair in zip(*batch)
    ]
    within_radius = hamming(forest.fingerprints[:, None], forest.fingerprints) <= radius
    assert sorted(pairs) == list(
        zip(*np.nonzero(within_radius & (forest.buckets[:, None] == forest.buckets)))
    )


def test_forest_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 5000)
    forest = Forest.grow(0 * values, values)
    visit_counts = []
    monkeypatch.setattr(
        bk_forest,
        "hamming",
        lambda left, right: visit_counts.append(len(left)) or hamming(left, right),
    )
    list(forest.search(0 * values[:100], values[:100], 3))
    assert sum(visit_counts) < 100 * len(values) / 5


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**12])
def test_any_three_bits_are_disjoint_from_at_least_one_mask(count):
    masks = build_bucket_masks(3, count)
    assert len(masks) <= 20
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )
