"""Test the corpus pipeline stages in order, using injected test cases and edge-case rows."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from marketlens.llm.tables import DOCUMENTS, LABELS
from marketlens.session import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)

PASSAGE = random_text(20, 60)
ESSAY = random_text(21, 5000)

# Synthetic data: toxic and non-toxic texts, exact duplicates, a near-duplicate, and two texts that share a passage.
TOXIC_ROWS = [(doc_id, f"{random_text(doc_id + 50, 20)} idiot") for doc_id in range(20)]
NON_TOXIC_ROWS = [(doc_id, random_text(doc_id + 50, 20)) for doc_id in range(20, 80)]
INJECTED_ROWS = [
    (80, ESSAY),
    (81, ESSAY),
    (82, f"{ESSAY} more"),
    (83, f"{random_text(22, 200)}\n{PASSAGE}"),
    (84, f"{PASSAGE}\n{random_text(23, 200)}"),
]


def write_folder(spark, data_dir, rows) -> str:
    docs_df = documents(spark, rows).selectExpr(
        "*", "'en' AS lang", "CAST(NULL AS string) AS source"
    )
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    label_rows = [
        (doc_id, 1, int(doc_id < len(TOXIC_ROWS)))
        for doc_id in range(len(TOXIC_ROWS + NON_TOXIC_ROWS))
    ]
    spark.createDataFrame(label_rows, LABELS.schema).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        TOXIC_ROWS + NON_TOXIC_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS,
    )


@pytest.fixture(scope="module")
def results(spark, folder) -> dict[str, list]:
    """Run the pipeline on documents with conflicting columns and return the output rows of each stage."""
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    rows_by_stage = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def ids(rows) -> list[tuple]:
    return [(row[0],) for row in rows]


def test_each_filter_drops_only_expected_rows(results):
    assert_same_rows(
        ids(results["toxicity"]), ids(NON_TOXIC_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS)
    )
    deduped_ids = [*range(20, 80), 81, 82, 83, 84, *range(102, 109), 106, None, 2**62]
    assert_same_rows(ids(results["exact_dedup"]), zip(deduped_ids))
    assert_same_rows(
        ids(results["simhash_near_dedup"]),
        zip(doc_id for doc_id in deduped_ids if doc_id not in (82, 103)),
    )


def test_substring_dedup_removes_shared_passage_and_updates_char_count(results):
    texts = {row.doc_id: row.text for row in results["substring_dedup"]}
    assert (texts[83], texts[84]) == (INJECTED_ROWS[3][1], random_text(23, 200))
    assert all(
        row.n_chars == len(row.text) and row.removed == "mine"
        for row in results["substring_dedup"]
    )
    assert_same_rows(
        ids(results["substring_dedup"]), ids(results["simhash_near_dedup"])
    )


def test_end_to_end_run_packs_retained_documents(spark, folder, results):
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    assert_same_rows(
        ids(row for row in packed_rows if row.piece == 0),
        ids(results["substring_dedup"]),
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [row[:5] for row in results["best_fit_packing"]],
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[2:]])
def test_downstream_stages_handle_unfiltered_edge_cases(spark, folder, stage):
    output_ids = {
        row.doc_id
        for row in stage(
            spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
        ).collect()
    }
    assert {None, 101, 105, 2**62} <= output_ids


def test_empty_input_returns_no_rows(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        table.empty(spark).write.parquet(f"{tmp_path}/{table.name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
