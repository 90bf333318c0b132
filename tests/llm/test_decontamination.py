import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeflow.llm.decontamination import drop_contaminated, find_contamination
from spokeflow.llm.suffix_array import SuffixArray
from tests.compare import assert_rows_equal
from tests.llm.brute_force import compute_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df_with_conflicting_columns,
    make_random_text,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_sorted_up_to_next_sentinel(tokens):
    tokens = [*tokens, 0]
    suffixes = {
        start: tokens[start : tokens.index(0, start)]
        for start, token in enumerate(tokens)
        if token
    }
    assert SuffixArray(np.array(tokens)).order.tolist() == sorted(
        suffixes, key=suffixes.get
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_matches_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(0)
    questions = [make_random_text(rng, rng.randint(4, 25), 4) for _ in range(25)]
    items = [*enumerate([*questions, *EDGE_CASE_TEXTS, "la " * 30]), (3, "w9 w9")]
    texts = [make_random_text(rng, rng.randrange(60), 4) for _ in range(80)]
    texts += [*EDGE_CASE_TEXTS, "LA, " * 50_000 + "w9-W9", "zwei wörter"]
    documents = [*enumerate(texts), (0, texts[0]), (None, "One!")]
    contamination_df = find_contamination(
        make_df_with_conflicting_columns(spark, documents),
        make_df_with_conflicting_columns(spark, items + items[:2], ITEMS_SCHEMA),
        6,
        block_bytes,
    )
    assert_rows_equal(
        contamination_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        compute_contamination(documents, items, 6),
    )


def test_matches_are_maximal_and_do_not_cross_document_boundaries(spark):
    documents_df = make_df_with_conflicting_columns(
        spark, [(1, "x y B c d e z a b c"), (2, "z a b"), (3, "c d z")]
    ).coalesce(1)
    contamination_df = find_contamination(
        documents_df,
        make_df_with_conflicting_columns(spark, [(None, "a b c d e f")], ITEMS_SCHEMA),
        3,
    )
    expected = [(1, 4, [(2, 4, None, 1), (7, 3, None, 0)]), (2, 0, []), (3, 0, [])]
    assert_rows_equal(
        contamination_df.select("doc_id", "longest_match", "matches"), expected
    )


def test_drop_contaminated_preserves_columns_and_runs_udf_once_without_shuffle(spark):
    documents_df = make_df_with_conflicting_columns(
        spark, [(1, "the quiz answer"), (2, "clean"), (3, None)]
    )
    clean_df = drop_contaminated(
        documents_df,
        make_df_with_conflicting_columns(spark, [(1, "Quiz answer?")], ITEMS_SCHEMA),
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert clean_df.columns == documents_df.columns and [
        row["doc_id"] for row in clean_df.collect()
    ] == [2, 3]
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(
            make_df_with_conflicting_columns(spark, [(1, "a")]),
            make_df_with_conflicting_columns(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_df_with_conflicting_columns(spark, []),
            make_df_with_conflicting_columns(spark, [(1, "a")], ITEMS_SCHEMA),
        ).count()
        == 0
    )
