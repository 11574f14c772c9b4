"""Test splitting against full-text tokenization, and sequence packing against a brute-force sum-of-squares check."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm import queries
from marketlens.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_sum_of_squares,
)
from marketlens.llm.text_encoder import text_encoder
from marketlens.llm.tokens import (
    WordCache,
    packed,
    broadcast_vocabulary,
    get_vocabulary_path,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

EDGE_CASE_STRINGS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0'sS.,AIΣİ\u0301\u0307",
    "J\u030c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return get_vocabulary_path(queries.PACKING_TOKENIZER)


def reference_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(
                ids[start : start + capacity]
            ), packed(ids[start : start + capacity])


def count_gapless_sequences(packed_rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_query_packs_all_tokens_near_optimally(
    spark, sample_dir, sample_texts, tokenizer_path
):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(sample_texts, tokenizer_path, 4096)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        count_gapless_sequences(packed_rows, 4096)
        <= sum(row.length for row in packed_rows) // 4096 + 2
    )


def test_edge_cases_round_trip_through_multi_shard_packing(spark, tokenizer_path):
    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        tokenizer_path,
        end_id=1,
        capacity=100,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS key", "0 AS shard", "0 AS offset"),
        100,
        shard_pieces=500,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert_same_rows(
        [row[:5] for row in rows], reference_pieces(EDGE_CASE_ROWS, tokenizer_path, 100)
    )
    assert count_gapless_sequences(rows, 100) == len(sequences)
    for row in rows:
        assert row.key == "mine" and row.offset in sequences[row.sequence_id].offsets
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), tokenizer_path, end_id=1)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="length from 1 to 10"):
        pack_pieces(
            spark.createDataFrame([(5,), (length,)], "length long"), capacity=10
        ).collect()


def test_each_placement_minimizes_sum_of_squares():
    def sum_squared_gap_counts(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    lengths, gaps = random.Random(0).choices(range(1, 21), k=300), [20]
    for length, (sequence_id, offset) in zip(lengths, pack_sum_of_squares(lengths, 20)):
        candidates = [
            [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert gaps[sequence_id] >= 0 and sum_squared_gap_counts(gaps) == min(
            map(sum_squared_gap_counts, candidates)
        )
        gaps += [20] * (gaps[-1] < 20)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_on_arbitrary_text(spark, name):
    path = get_vocabulary_path(name)
    tokenizer = Tokenizer.from_file(path)
    encode = text_encoder(broadcast_vocabulary(spark, path))

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8")).map(
            "".join
        )
    )
    def assert_encoding_matches(text):
        assert encode(text.encode()) == packed(
            tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_encoding_matches()


def test_word_cache_respects_capacity():
    cache = WordCache(lambda words: [[int(word)] for word in words], capacity=8)
    assert (
        cache.encode([list(map(str, range(100)))])
        == [np.arange(100, dtype="<u4").tobytes()]
        and len(cache) <= 8
    )
