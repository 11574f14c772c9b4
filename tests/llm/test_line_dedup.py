"""Test hash-based line and paragraph deduplication against hand-computed cases and a sequential reference."""

import re

from pyspark.sql.functions import expr

from marketlens.llm import queries
from marketlens.llm.line_dedup import deduplicate_text_units
from marketlens.llm.stretches import normalize_text
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

PASSAGE = random_text(10, 60)


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        unique_lines = []
        for line in text.splitlines(keepends=True):
            if normalize_text(line) not in seen:
                unique_lines.append(line)
            seen.add(normalize_text(line))
        yield doc_id, "".join(unique_lines)


def test_line_dedup_matches_sequential_reference(spark, sample_texts):
    deduped_df = deduplicate_text_units(
        documents(spark, sample_texts), min_chars=0, stretch_words=None
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), reference_line_dedup(sample_texts)
    )


def test_query_offsets_reconstruct_original_texts(spark, sample_dir, sample_texts):
    originals = dict(sample_texts)
    rows = queries.repeated_lines(spark, sample_dir).collect()
    assert len(rows) == len(originals) and any(row.removed for row in rows)
    for row in rows:
        restored = row.text
        for span in row.removed:
            removed_text = originals[row.doc_id][span.start : span.end]
            assert (span.first_id, span.first_start) < (row.doc_id, span.start)
            assert normalize_text(
                originals[span.first_id][span.first_start :]
            ).startswith(normalize_text(removed_text).split()[0])
            restored = restored[: span.start] + removed_text + restored[span.start :]
        assert restored == originals[row.doc_id] and row.n_removed == len(
            restored
        ) - len(row.text)


def test_matching_ignores_case_whitespace_and_unicode_form(spark):
    variant = "  " + PASSAGE.upper().replace(" ", " \t").replace("É", "É") + "\r\n"
    docs_df = documents(spark, [(1, f"intro\n{PASSAGE}"), (2, f"é\n{variant}end")])
    [_, second_row] = deduplicate_text_units(docs_df).sort("doc_id").collect()
    assert (second_row.text, [tuple(span) for span in second_row.removed]) == (
        "é\nend",
        [(2, 2 + len(variant), 1, 6)],
    )


def test_removes_short_lines_only_within_long_duplicate_runs(spark):
    verse = "".join(f"line {i} of a verse\n" for i in range(4))
    rows = [
        (1, f"Yes.\n{verse}"),
        (2, f"Yes.\nown\n{verse}own too"),
        (3, f"{PASSAGE}\n\n{PASSAGE}"),
    ]
    deduped_df = deduplicate_text_units(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        deduped_df, [rows[0], (2, "Yes.\nown\nown too"), (3, f"{PASSAGE}\n\n")]
    )


def test_removes_short_boilerplate_and_keeps_incidental_adjacent_duplicates(spark):
    footer = "All rights reserved.\n"
    bodies = [
        f"Yes.\n{'Me too.' if doc_id < 4 else 'Not me.'}\n{doc_id}"
        for doc_id in range(5)
    ]
    docs_df = documents(
        spark,
        [(doc_id, f"page {doc_id}\n{footer}{bodies[doc_id]}") for doc_id in range(5)],
    )
    first_row, *later_rows = deduplicate_text_units(docs_df).sort("doc_id").collect()
    assert (first_row.text, first_row.removed) == (f"page 0\n{footer}{bodies[0]}", [])
    assert [row.text for row in later_rows] == [
        f"page {doc_id}\n{bodies[doc_id]}" for doc_id in range(1, 5)
    ]
    assert [tuple(span) for row in later_rows for span in row.removed] == [
        (7, 7 + len(footer), 0, 7)
    ] * 4


def test_boilerplate_detection_uses_document_frequency_under_skew(spark):
    footer_rows = [(doc_id, f"{doc_id}\nBack to top") for doc_id in range(3000)]
    repetitive_row = (3000, "".join(f"verse {i}\nLa la\n" for i in range(3000)))
    duplicate_rows = [(3001, "".join(f"reply {i}\nMe too.\n" for i in range(6)))] * 6
    deduped_df = deduplicate_text_units(
        documents(spark, [*footer_rows, repetitive_row, *duplicate_rows])
    ).select("doc_id", "text")
    assert_same_rows(
        deduped_df,
        [
            footer_rows[0],
            *((doc_id, f"{doc_id}\n") for doc_id in range(1, 3000)),
            repetitive_row,
            *duplicate_rows,
        ],
    )


def test_removes_entire_duplicate_passage_at_any_offset_in_line(spark):
    passages = [random_text(seed, 49 + seed % 3 * 20) for seed in range(100)]
    contexts = [
        (
            f"{random_text(1000 + n, n % 60)} <{n} ",
            f" {n}> {random_text(2000 + n, n % 70)}",
        )
        for n in range(300)
    ]
    rows = [
        (doc_id, passages[doc_id % 100].join(context))
        for doc_id, context in enumerate(contexts)
    ]
    deduped_df = deduplicate_text_units(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        deduped_df,
        [
            *rows[:100],
            *((doc_id, "".join(contexts[doc_id])) for doc_id in range(100, 300)),
        ],
    )


def test_removes_passages_across_lines_at_boundaries_and_within_document(spark):
    other_passage = random_text(11, 70)
    wrapped = PASSAGE.upper().replace(" ", "\n", 3)
    rows = [
        (1, f"a {PASSAGE} b"),
        (2, f"{wrapped} c"),
        (3, f"d {PASSAGE}"),
        (4, f"e {other_passage} f {other_passage} g"),
    ]
    deduped_rows = (
        deduplicate_text_units(documents(spark, rows)).sort("doc_id").collect()
    )
    assert [row.text for row in deduped_rows] == [
        rows[0][1],
        " c",
        "d ",
        f"e {other_passage} f  g",
    ]
    assert [tuple(span) for span in deduped_rows[1].removed] == [
        (0, len(wrapped), 1, 2)
    ]


def test_indented_line_of_window_length_does_not_match_itself(spark):
    rows = [(1, f"  {random_text(12, 25)}")]
    assert_same_rows(
        deduplicate_text_units(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    deduped_df = deduplicate_text_units(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert re.search(r"ReusedExchange \[key#\d+, data#\d+\]", plan)


def test_paragraph_dedup_ignores_line_wrapping_and_respects_rank(spark):
    rows = [
        (1, f"first\n\n{PASSAGE}\n \nlast"),
        (2, PASSAGE.replace(" ", "\n", 5)),
        (3, PASSAGE),
    ]
    rank = expr("-nullif(doc_id, 3)")
    deduped_df = deduplicate_text_units(
        documents(spark, rows), unit="paragraph", stretch_words=None, rank=rank
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, "first\n\nlast"), rows[1], (3, "")]
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    deduped_df = deduplicate_text_units(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), min_chars=100
    )
    duplicate_rows = [(None, random_text(2, 40)), (106, random_text(5, 40))]
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(row[0], "") if row in duplicate_rows else row for row in EDGE_CASE_ROWS],
    )
    assert_columns_preserved(deduped_df, ["removed", "n_removed"])


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_text_units(documents(spark, [])).collect() == []


def test_keeps_first_occurrence_of_line_shared_by_all_documents(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat('{PASSAGE}', char(10), id) AS text"
    )
    deduped_df = deduplicate_text_units(docs_df).select("doc_id", "text")
    assert_same_rows(
        deduped_df,
        [(0, f"{PASSAGE}\n0"), *((doc_id, str(doc_id)) for doc_id in range(1, 3000))],
    )
