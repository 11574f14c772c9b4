"""Test score-based BPE merging against the sentencepiece library."""

import hashlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from marketlens.llm import queries
from marketlens.llm.agenda import BpeMerger
from marketlens.llm.sentence_pieces import (
    SentencePieceModel,
    decode_ids,
    encode_texts,
    encode_and_decode,
)
from marketlens.llm.tokens import packed, get_vocabulary_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return get_vocabulary_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def reference_tokenize(rows, processor):
    for doc_id, text in rows:
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        yield doc_id, packed(ids), processor.decode(ids)


def test_query_matches_sentencepiece(spark, sample_dir, sample_texts, library):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, ids, decoded in reference_tokenize(sample_texts, library)
    ]
    assert_same_rows(queries.piece_round_trip(spark, sample_dir), expected)


def test_handles_edge_cases_and_conflicting_columns(spark, model_path, library):
    rows = [*EDGE_CASE_ROWS, (1, "ab" * 50_000), (2, " " * 1000)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    for result_df in (
        encode_and_decode(docs_df, model_path),
        decode_ids(encode_texts(docs_df, f"file://{model_path}"), model_path),
    ):
        assert_same_rows(
            result_df.select("doc_id", "ids", "decoded"),
            reference_tokenize(rows, library),
        )
        assert_columns_preserved(result_df, ["ids", "decoded"])


def test_null_or_empty_ids_decode_to_empty_string(spark, model_path):
    rows = decode_ids(
        spark.createDataFrame([(None,), (b"",)], "ids binary"), model_path
    ).collect()
    assert [row.decoded for row in rows] == ["", ""]


def test_empty_input_returns_no_rows(spark, model_path):
    assert encode_and_decode(documents(spark, []), model_path).collect() == []


@pytest.mark.parametrize("short_word", [0, 1000])
def test_both_merge_strategies_match_sentencepiece_on_arbitrary_text(
    model_path, library, monkeypatch, short_word
):
    monkeypatch.setattr("marketlens.llm.agenda._SHORT_WORD", short_word)
    model = SentencePieceModel(Path(model_path).read_bytes())

    @settings(deadline=None, database=None, max_examples=1000)
    @given(
        st.text(st.sampled_from("   ▁\n=-.,'aaethin1") | st.characters(codec="utf-8"))
    )
    def assert_encoding_matches(text):
        assert model.encode([text.encode()]) == [
            packed(library.encode(text, add_bos=True, add_eos=True))
        ]

    assert_encoding_matches()


def test_mismatch_with_sentencepiece_fails_batch(model_path, monkeypatch):
    model = SentencePieceModel(Path(model_path).read_bytes())
    monkeypatch.setattr(
        BpeMerger, "merge", lambda self, words: [[len(word)] for word in words]
    )
    with pytest.raises(ValueError, match="disagrees"):
        model.encode([b"unmerged"])
