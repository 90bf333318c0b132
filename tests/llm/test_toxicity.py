import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from spokeflow.llm.logistic import fit_logistic, sigmoid
from spokeflow.llm.toxicity import drop_toxic, log_count_ratios, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df_with_conflicting_columns,
    make_random_text,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Synthetic test words, not real insults.
INSULTS = ["grobnik", "snärvel", "plontz"]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [
        f"{make_random_text(rng, 30)} {rng.choice(INSULTS) if doc_id % 5 == 0 else ''} {make_random_text(rng, 5)}"
        for doc_id in range(500)
    ]
    return [
        *enumerate(texts),
        (7, texts[7]),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, 501),
    ]


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    return spark.createDataFrame(
        [*label_rows, (0, 1), (1, None), (None, 1), (501, 0), (9999, 1)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark, corpus, labels):
    return train_toxicity(make_df_with_conflicting_columns(spark, corpus), labels)


def test_classifies_unlabelled_documents_and_preserves_columns(spark, corpus, model):
    documents_df = make_df_with_conflicting_columns(spark, corpus)
    filtered_df = drop_toxic(documents_df, model)
    non_toxic_ids = [
        doc_id
        for doc_id, text in corpus
        if not any(insult in (text or "") for insult in INSULTS)
    ]
    assert filtered_df.columns == documents_df.columns
    assert [row["doc_id"] for row in filtered_df.collect()] == non_toxic_ids


def test_detects_insults_case_insensitively_and_at_end_of_very_long_text(spark, model):
    texts = [
        "SNÄRVEL!!",
        "those grobniks",
        make_random_text(random.Random(2), 400_000) + " plontz.",
        "grob",
        "nik",
        None,
        "",
    ]
    scores = [
        score
        for (score,) in make_df_with_conflicting_columns(spark, list(enumerate(texts)))
        .select(model.score())
        .collect()
    ]
    assert [score >= 0.5 for score in scores[:3]] == [True] * 3
    assert 0 < scores[-1] == scores[-2] < 0.5


def test_learns_from_labels_that_single_insult_in_long_text_is_not_toxic(spark):
    rng = random.Random(3)

    def make_text(doc_id: int) -> str:
        passages = [make_random_text(rng, 30) for _ in range(rng.randint(20, 60))]
        return (
            " plontz ".join(passages)
            if doc_id % 4 == 0
            else " ".join([*passages, "plontz"])
        )

    documents_df = make_df_with_conflicting_columns(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(200)]
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)], LABELS_SCHEMA
    )
    filtered_df = drop_toxic(
        documents_df.filter("doc_id >= 160"), train_toxicity(documents_df, labels)
    )
    assert {row["doc_id"] for row in filtered_df.collect()} == {
        doc_id for doc_id in range(160, 200) if doc_id % 4
    }


def test_model_trained_on_bounded_sample_classifies_held_out_documents(
    spark, corpus, labels
):
    small_model = train_toxicity(
        make_df_with_conflicting_columns(spark, corpus),
        labels,
        max_examples=300,
        max_features=80,
        max_entries=900,
    )
    held_out_df = make_df_with_conflicting_columns(spark, corpus[400:500]).select(
        col("doc_id") % 5 == 0, small_model.score() >= 0.5
    )
    assert all(actual == predicted for actual, predicted in held_out_df.collect())


def test_model_trained_on_empty_input_drops_no_documents(spark, labels):
    empty_df = make_df_with_conflicting_columns(spark, [])
    empty_model = train_toxicity(empty_df, labels)
    assert drop_toxic(empty_df, empty_model).count() == 0
    assert (
        drop_toxic(
            make_df_with_conflicting_columns(spark, [(1, "plontz")]), empty_model
        ).count()
        == 1
    )


def test_log_count_ratios_match_class_sign_and_exclude_insignificant_features():
    buckets, ratios = log_count_ratios(
        np.array([50, 0, 100, 1, 0]), np.array([0, 50, 100, 0, 0]), 10
    )
    assert buckets.tolist() == [0, 1] and ratios[0] > 3 and ratios[1] < -3


def test_logistic_regression_converges_to_near_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.random((300, 6)) < 0.3
    scale = np.arange(1.0, 7)
    labels = (rng.random(300) < sigmoid(3.0 * features[:, 0] - 1)).astype(int)
    weights, bias = fit_logistic(*np.nonzero(features), scale, labels, 2.0)
    gradient = (features * scale).T @ (
        sigmoid(features * scale @ weights + bias) - labels
    ) + 2.0 * weights
    assert np.abs(gradient).max() < 0.5 and weights[0] > 2
