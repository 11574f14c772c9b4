"""Test held-out accuracy and the effect of counterfactual identity swaps on neutral mentions of groups."""

import zlib
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import when

from marketlens.llm import queries
from marketlens.llm.logistic import fit_logistic
from marketlens.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = queries.toxicity_scores(spark, str(data_dir)).join(
        labels_df, "doc_id", "left"
    )
    rows = scored_df.collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    toxic_preds, clean_preds = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    # Allow some false negatives: about 5% of the sample's toxic texts contain no abusive words.
    assert sum(toxic_preds) >= 0.9 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.005 * len(clean_preds)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic",
        when(queries.held_out(), 1 - labels_df.toxic).otherwise(labels_df.toxic),
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, sample_dir)


def test_identity_swaps_debias_neutral_mentions_and_still_flag_insults(spark):
    # Synthetic biased data: one group appears only in toxic sentences, the others only in non-toxic ones.
    insults = ["idiots", "morons", "losers", "fools", "clowns"]
    places = ["town", "school", "street", "office", "market"]
    toxic_texts = [
        f"The immigrants in our {place} are {insult}."
        for insult, place in product(insults, places)
    ]
    clean_texts = [
        f"The {group} in our {place} are {trait}."
        for group, place, trait in product(
            ["locals", "citizens", "bakers"], places, ["busy", "kind", "here", "voting"]
        )
    ]
    docs_df = documents(spark, enumerate(toxic_texts + clean_texts))
    labels_df = labels(
        spark, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    baseline, debiased = (
        fit_toxicity(docs_df, labels_df, fairness=weight) for weight in (0.0, 1.0)
    )

    neutral = b"The immigrants are cooking."
    swapped = b"The locals are cooking."
    insulting = b"The bakers are idiots."
    assert baseline.chance(neutral) > THRESHOLD > baseline.chance(insulting)
    assert (
        debiased.chance(neutral) == pytest.approx(debiased.chance(b""), abs=0.02)
        and debiased.chance(insulting) > THRESHOLD
    )
    assert debiased.chance(neutral) == pytest.approx(debiased.chance(swapped), abs=0.02)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    toxic_rows = [
        (doc_id, f"{random_text(doc_id + 50, 20)} idiot") for doc_id in range(20)
    ]
    clean_rows = [(doc_id, random_text(doc_id + 50, 20)) for doc_id in range(20, 80)]
    toxic_suffix_row = (None, f"{random_text(7, 100_000)} {'IDIOT! ' * 30}")
    edge_case_labels = [
        (None, 1),
        (101, 0),
        (105, 0),
        (105, 1),
        (105, 1),
        (106, 0),
        (107, None),
        (999, 1),
    ]
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(80)] + edge_case_labels
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*toxic_rows, toxic_suffix_row, *clean_rows, *EDGE_CASE_ROWS])
    )
    model = fit_toxicity(docs_df, with_conflicting_columns(labels_df))

    scored_df = score_toxicity(docs_df, model)
    assert_same_rows(
        scored_df.filter("predicted = 1").select("doc_id", "text"),
        [*toxic_rows, toxic_suffix_row],
    )
    assert_columns_preserved(scored_df, ["score", "predicted"])
    assert_same_rows(
        drop_toxic(docs_df, model).select("doc_id", "text"), clean_rows + EDGE_CASE_ROWS
    )


def test_training_sample_is_capped_at_max_examples(spark, monkeypatch):
    docs_df = documents(spark, [(i % 10, f"text {i}") for i in range(200)])
    fit_spy = Mock(wraps=fit_logistic)
    monkeypatch.setattr("marketlens.llm.toxicity.fit_logistic", fit_spy)
    fit_toxicity(
        docs_df, labels(spark, [(doc_id, 0) for doc_id in range(10)]), max_examples=4
    )
    assert len(fit_spy.call_args.args[0].labels) == 4


def test_handles_empty_input(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert (
        model == ToxicityModel({}, 0.0)
        and score_toxicity(documents(spark, []), model).collect() == []
    )
