"""Test exact deduplication by block-level surrogate keys against direct string comparison."""

from pathlib import Path

import pytest
from pyspark.sql.functions import count, count_distinct, expr

from marketlens.llm import queries
from marketlens.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from marketlens.llm.naming import with_surrogate_keys
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "text", "keep_id", "group_size", "kept"]


def reference_exact_dedup(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, text, keep_id, len(group_ids), doc_id == keep_id


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir).toArrow()
    assert_matches_sql(result, queries.EXACT_DUPLICATES_SQL, Path(sample_dir))


def test_distinguishes_prefixes_reordered_blocks_and_block_boundaries(spark):
    texts = ["abcd" * n for n in range(6)] + [
        "abcdefgh",
        "efghabcd",
        "abcdefg",
        "abcdefgh\x00",
        "Abcd",
        "abcé",
        "abcè",
    ]
    rows = list(enumerate(texts * 2))
    marked_df = mark_exact_duplicates(documents(spark, rows), block_bytes=4)
    assert_same_rows(marked_df.select(RESULT_COLUMNS), reference_exact_dedup(rows))
    assert marked_df.select("identity").distinct().count() == len(texts)


def test_handles_edge_cases_and_conflicting_columns(spark):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), block_bytes=1 << 16
    )
    assert_same_rows(
        marked_df.select(RESULT_COLUMNS), reference_exact_dedup(EDGE_CASE_ROWS)
    )
    assert_columns_preserved(marked_df, ["identity", "keep_id", "group_size", "kept"])


def test_counts_every_duplicate_multi_block_row(spark):
    rows = [(1, "abcdefghij")] * 3 + [(None, "abcdefghij")]
    assert_same_rows(
        mark_exact_duplicates(documents(spark, rows), block_bytes=4).select(
            RESULT_COLUMNS
        ),
        reference_exact_dedup(rows),
    )


def test_drop_duplicates_keeps_one_row_per_text(spark):
    rows = [(1, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b"), (4, None), (2, "")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(3, "a"), (None, "b"), (4, None)]
    )


@pytest.mark.parametrize("operator", [mark_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_skewed_value_gets_one_surrogate_key_across_salt_buckets(spark):
    skewed_df = spark.range(3000).withColumn(
        "value", expr("if(id % 3 = 0, -1, id % 500)")
    )
    keyed_df = with_surrogate_keys(
        skewed_df, ["value"], keep=["id", "value"], spread_by=["id"], crowd=10
    )
    counts = keyed_df.agg(
        count("*"), count_distinct("name"), count_distinct("value", "name")
    ).first()
    assert tuple(counts) == (3000, 501, 501)
