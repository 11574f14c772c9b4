"""Test suffix sorting against a naive sort and passage deduplication against a brute-force sliding window."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries
from marketlens.llm.suffix_dedup import deduplicate_passages
from marketlens.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    random_text,
    with_conflicting_columns,
)

REPETITIVE_PATTERNS = [b"\x00", b"\xff", b"ab", b"\x00" * 70, b"ab" * 40, b"abc" * 31]


def brute_force_dedup(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(texts, key=lambda row: id_order(row[0])):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if min_doc_ids.setdefault(data[offset : offset + window], doc_id) != doc_id:
                removal_mask[offset : offset + window] = b"\x01" * window
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def collect_dedup_results(docs_df, **options):
    rows = deduplicate_passages(docs_df, **options).collect()
    return [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept_bytes),
        )
        for row in rows
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(sample_texts, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("window", "chunk_bytes"), [(50, 1 << 20), (50, 1500), (16, 1000), (200, 4000)]
)
def test_matches_brute_force_with_high_frequency_passage(spark, window, chunk_bytes):
    rng = random.Random(window)
    source_text = random_text(1, 300) + "a" * 300 + "ab" * 150 + "\x00" * 120
    common_passage = random_text(2, 15)

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return rng.choice(
            [
                common_passage,
                random_text(rng.random(), 3),
                source_text[start : start + rng.randint(1, 3 * window)],
            ]
        )

    rows = [
        (rng.randrange(90), "".join(sample_fragment() for _ in range(5)))
        for _ in range(100)
    ]
    actual = collect_dedup_results(
        documents(spark, rows), min_bytes=window, chunk_bytes=chunk_bytes
    )
    assert_same_rows(actual, brute_force_dedup(rows, window))


def test_min_length_is_exact_and_matches_do_not_cross_documents(spark):
    text = "".join(map(chr, range(33, 127)))
    rows = [
        (1, text[:40]),
        (2, text[40:]),
        (3, text[:89]),
        (4, f" {text[44:]} "),
        (5, f" {text[45:]}\n"),
    ]
    spans_by_doc = {
        doc_id: spans
        for doc_id, _, spans, _ in collect_dedup_results(documents(spark, rows))
    }
    assert spans_by_doc == {1: [], 2: [], 3: [], 4: [(1, 51)], 5: []}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    actual = collect_dedup_results(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), chunk_bytes=20_000
    )
    assert_same_rows(actual, brute_force_dedup(EDGE_CASE_ROWS, 50))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_dedup_results(documents(spark, rows)) == [
        (doc_id, 0, [], b"") for doc_id, _ in rows
    ]


def test_difference_cover_generates_all_residues():
    assert {(left - right) % PERIOD for left in COVER for right in COVER} == set(
        range(PERIOD)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(REPETITIVE_PATTERNS), min_size=1, max_size=12))
def test_concatenated_buckets_equal_suffix_array(parts):
    text = b"".join(parts)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size=64
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
