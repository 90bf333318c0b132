import math
import random
from collections import Counter

import pytest

from spokeflow.llm.importance import fit_importance, resample
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df_with_conflicting_columns,
    make_random_text,
)


def test_selects_text_similar_to_target_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [
        make_random_text(rng, 80, 30).replace(" ", "$$$ " if doc_id % 4 == 0 else " ")
        for doc_id in range(400)
    ]
    documents_df = make_df_with_conflicting_columns(spark, list(enumerate(texts)))
    model = fit_importance(
        documents_df,
        documents_df.filter("doc_id % 4 != 0 AND doc_id < 200"),
        max_targets=100,
    )
    sample = resample(documents_df, model, 0.75).orderBy("rank").collect()
    assert {row.doc_id for row in sample if row.kept} == {
        doc_id for doc_id in range(400) if doc_id % 4
    }
    assert [row.rank for row in sorted(sample, key=lambda row: -row.score)] == list(
        range(400)
    )
    assert_rows_equal(resample(documents_df.repartition(5), model, 0.75), sample)


def test_weights_are_ratios_of_counts_over_all_documents(spark):
    documents_df = make_df_with_conflicting_columns(
        spark, [(1, "A b!"), (2, "b " * 100_000), (3, None)]
    )
    model = fit_importance(
        documents_df,
        make_df_with_conflicting_columns(spark, [(1, ""), (1, ""), (None, "")]),
        buckets=50_000,
    )
    assert (model.raw_counts.sum(), model.target_counts.sum()) == (5 + 199_999, 5)
    raw_probs = [(count + 1) / (200_004 + 50_000) for count in (1, 100_001, 1, 1, 1)]
    expected = sum(
        math.log((1 + 50_000 * prob) / (5 + 50_000) / prob) for prob in raw_probs
    )
    log_weights = [
        log_weight
        for (log_weight,) in documents_df.select(model.log_weight()).collect()
    ]
    assert (
        log_weights[0] == pytest.approx(expected)
        and log_weights[1] < 0
        and log_weights[2] == 0
    )


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    documents_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'good', 'poor') AS text"
    )
    model = fit_importance(
        documents_df,
        documents_df.filter("doc_id % 2 = 0 OR doc_id % 6 = 1"),
        buckets=64,
    )
    sample_counts = Counter(
        row.doc_id % 2
        for row in resample(documents_df, model, 0.05).filter("kept").collect()
    )
    assert sample_counts.total() == 2000 and sample_counts[0] / sample_counts[
        1
    ] == pytest.approx(3, rel=0.15)


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(EDGE_CASE_TEXTS), (1, ""), (1, ""), (None, None), (None, None)]],
)
def test_edge_case_rows_have_uniform_weights_when_target_is_empty(spark, rows):
    documents_df = make_df_with_conflicting_columns(spark, rows)
    sample = resample(
        documents_df,
        fit_importance(documents_df, make_df_with_conflicting_columns(spark, [])),
        0.5,
    ).collect()
    assert [row.log_weight for row in sample] == pytest.approx([0] * len(rows))
    assert sum(row.kept for row in sample) == len(rows) // 2
