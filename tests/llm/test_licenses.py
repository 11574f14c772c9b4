"""Test license detection against injected notices and exhaustive window verification."""

import random

import pytest

from marketlens.llm import queries
from marketlens.llm.license_notices import NOTICES
from marketlens.llm.licenses import NoticeScanner, compute_num_bands, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

SAMPLE_LINES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "GPL-3.0": "GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "Released under the MIT License",
}


def scan(texts, notices=NOTICES):
    return NoticeScanner(notices, 5, 0.8, 1e-4, 2).scan(
        [text.encode() for text in texts]
    )


def test_query_detects_only_expected_licenses(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, [name for name, line in SAMPLE_LINES.items() if line in text])
        for doc_id, text in sample_texts
    ]
    assert any(names for _, names in expected)
    assert_same_rows(
        queries.license_matches(spark, sample_dir).drop("matches"), expected
    )


def test_detects_each_notice_at_any_offset_without_matching_similar_licenses():
    for word_offset in (0, 1, 7, 31, 32, 500):
        prefix = random_text(word_offset, word_offset) + "\n"
        matches = scan(
            [
                f"{prefix}{notice_text.upper()}\n{random_text(1, word_offset % 3 * 20)}"
                for _, notice_text in NOTICES
            ]
        )
        end_offsets = [
            len(prefix + notice_text.rstrip(".")) for _, notice_text in NOTICES
        ]
        assert matches == [
            [(name, 1.0, len(prefix), end)]
            for (name, _), end in zip(NOTICES, end_offsets)
        ]


@pytest.mark.parametrize("n_shingles", [5, 10, 20, 65, 300])
def test_matches_passages_at_threshold_but_not_below(n_shingles):
    notice_words = random_text(0, n_shingles + 4).split()
    rng = random.Random(0)

    def count_matches(n_words):
        passage = " ".join(notice_words[:n_words])
        texts = [
            f"{random_text(n, rng.randrange(700))} {passage} {random_text(-n, 700)}"
            for n in range(1, 201)
        ]
        return sum(map(len, scan(texts, [("made-up", " ".join(notice_words))])))

    assert count_matches(n_shingles * 4 // 5 + 4) >= 198
    assert count_matches(n_shingles * 4 // 5 + 3) == 0


def test_ignores_scattered_fragments_and_matches_repeated_notices():
    notice_words = random_text(0, 24).split()
    fragmented_text = f" {random_text(1, 200)} ".join(
        " ".join(notice_words[start : start + 10]) for start in range(0, 20, 5)
    )
    repeated_text = f" {random_text(1, 200)} ".join([" ".join(notice_words)] * 2)
    assert [
        len(matches)
        for matches in scan(
            [fragmented_text, repeated_text], [("made-up", " ".join(notice_words))]
        )
    ] == [0, 2]


def test_num_bands_is_minimal_for_target_false_negative_rate():
    num_bands = compute_num_bands(0.25, band_rows=2, miss_chance=1e-3)
    assert (1 - 0.25**2) ** num_bands <= 1e-3 < (1 - 0.25**2) ** (num_bands - 1)


def test_handles_edge_cases_and_conflicting_columns(spark):
    licensed_rows = [(None, "İ all RIGHTS, reserved")] * 2 + [
        (1, f"{random_text(1, 300_000)} All rights reserved.")
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + licensed_rows))
    )
    expected = [
        (row[0], ["LicenseRef-All-Rights-Reserved"] * (row in licensed_rows))
        for row in EDGE_CASE_ROWS + licensed_rows
    ]
    assert_same_rows(scanned_df.select("doc_id", "licenses"), expected)
    assert_columns_preserved(scanned_df, ["licenses", "matches"])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
