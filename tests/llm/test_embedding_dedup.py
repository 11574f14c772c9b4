"""Test indexed embedding deduplication against brute-force cosine similarity on synthetic vectors."""

import math

import numpy as np
import pytest

from marketlens.llm import queries
from marketlens.llm.embedding_dedup import mark_embedding_duplicates
from marketlens.llm.quantisation import fit_quantiser, fit_rotation, l2_normalize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    component_ids,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>, label int"
    )


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    ids, vectors, labels = zip(*rows)
    unit_vectors = l2_normalize(np.array(vectors))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    components = component_ids(ids, lambda left, right: adjacency[left, right])
    return [
        (vec_id, int(n) - 1, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(ids, adjacency.sum(axis=1), components)
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, sample_dir), brute_force_dedup(rows)
    )


def test_dense_cluster_with_duplicates_has_exact_counts_across_tiles(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((400, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_to_cosine(base_vectors[[0] * 200], 0.995, rng),
            base_vectors[[0] * 50],
            3 * base_vectors[:20],
        ]
    )
    rows = [
        (vec_id, vector, vec_id % 5 // 4)
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    marked_df = mark_embedding_duplicates(table(spark, rows), part_rows=40)
    assert_same_rows(marked_df.select(RESULT_COLUMNS), brute_force_dedup(rows))


@pytest.mark.parametrize("common_direction", [0.0, 1.5])
def test_high_recall_and_no_false_positives_near_threshold(spark, common_direction):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.standard_normal((2000, 64)) + common_direction)
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_to_cosine(unit_vectors[:1000], 0.9301, rng),
            rotate_to_cosine(unit_vectors[1000:], 0.9299, rng),
        ]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    marked_df = mark_embedding_duplicates(table(spark, rows), sample_rows=1500)
    actual_links = np.array([row.n_links for row in marked_df.sort("vec_id").collect()])
    expected_links = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.95 * expected_links.sum() >= 1900


def test_handles_edge_cases_and_conflicting_columns(spark):
    unit_x, nan, inf = [1.0, 0.0], math.nan, math.inf
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 0.0],
    ]
    unmatched_vectors = [*invalid_vectors, [1.0, 0.0, 0.0], [-1.0, 0.0]]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(unmatched_vectors)]
    rows += [
        (30, unit_x, None),
        (31, unit_x, None),
        (32, unit_x, 2),
        (None, None, None),
    ]
    connected_rows = [
        (3, unit_x, 1),
        (3, unit_x, 1),
        (None, [1e300, 0.0], 1),
        (4, [0.95, 0.3], 1),
        (2, [8e-300, 6e-300], 1),
    ]
    marked_df = mark_embedding_duplicates(
        with_conflicting_columns(table(spark, rows + connected_rows))
    )
    expected_connected = [
        (3, 3, 2, False),
        (3, 3, 2, False),
        (None, 3, 2, False),
        (4, 4, 2, False),
        (2, 1, 2, True),
    ]
    assert_same_rows(
        marked_df.select(RESULT_COLUMNS),
        [(row[0], 0, row[0], True) for row in rows] + expected_connected,
    )
    assert_columns_preserved(marked_df, ["n_links", "component_id", "kept"])


def test_single_cluster_input_forms_one_component(spark):
    rng = np.random.default_rng(2)
    rows = [
        (*row, 0)
        for row in enumerate(rotate_to_cosine(np.eye(32)[[0] * 30], 0.98, rng).tolist())
    ]
    marked_rows = mark_embedding_duplicates(
        table(spark, rows), label_column=None
    ).collect()
    assert {row.component_id for row in marked_rows} == {0}
    assert sum(row.n_links for row in marked_rows) >= 0.99 * sum(
        n_links for _, n_links, _, _ in brute_force_dedup(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_embedding_duplicates(table(spark, [])).collect() == []


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(3)
    unit_vectors = l2_normalize(
        rng.standard_normal((2000, 16)) * np.linspace(0.2, 3, 16) + 0.5
    )
    centered = unit_vectors - unit_vectors.mean(axis=0)
    rotation = fit_rotation(centered, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert (
        np.abs(centered @ rotation).sum()
        > np.abs(centered @ random_rotation).sum()
        > np.abs(centered).sum()
    )
    assert (
        np.abs(
            fit_quantiser(unit_vectors, 0.93, 0.99, 8).bits(unit_vectors).mean(axis=0)
            - 0.5
        ).max()
        < 0.08
    )
