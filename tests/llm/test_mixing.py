import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm.mixing import plan_mix, compute_corpus_stats
from spokeflow.llm.quota_flow import allocate_capped_shares, route_quotas
from tests.compare import assert_rows_equal
from tests.llm.brute_force import tokenize
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df_with_conflicting_columns

SINGLE_SOURCE_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
MULTI_SOURCE_SCHEMA = "doc_id BIGINT, text STRING, source ARRAY<STRING>"


def test_excess_over_cap_is_redistributed():
    assert allocate_capped_shares(100, [1, 2, 3, 0], [300, 40, 9, 50]) == [51, 40, 9, 0]
    assert allocate_capped_shares(100, [1, 1], [3, 0]) == [3, 0]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 4]), min_size=3, max_size=3),
    st.lists(st.integers(0, 9), min_size=2, max_size=2),
)
def test_route_quotas_finds_min_cost_max_flow(sizes, quotas):
    def score_flow(
        exclusive_a: int, shared_a: int, shared_b: int, exclusive_b: int
    ) -> tuple:
        allocations = [exclusive_a, shared_a + shared_b, exclusive_b]
        is_feasible = (
            exclusive_a + shared_a <= quotas[0] and exclusive_b + shared_b <= quotas[1]
        )
        is_feasible &= all(
            amount <= 2 * size for amount, size in zip(allocations, sizes)
        )
        cost = sum(
            8 * word_index // size
            for amount, size in zip(allocations, sizes)
            if size
            for word_index in range(1, amount + 1)
        )
        return is_feasible, sum(allocations), -cost

    flows = route_quotas(sizes, [[0], [0, 1], [1]], quotas, 2)
    candidates = product(*(range(2 * sizes[pattern] + 1) for pattern in (0, 1, 1, 2)))
    best_score = max(score_flow(*candidate) for candidate in candidates)
    assert (
        score_flow(
            *(amount for pattern_flows in flows for amount in pattern_flows.values())
        )
        == best_score
    )


def test_source_word_counts_approximate_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            "w " * rng.randrange(40),
            rng.choices(["hot", "b", "tiny", None], [60, 20, 1, 19])[0],
        )
        for doc_id in range(3000)
    ]
    rows += [
        rows[0],
        (None, "no id", "b"),
        (-1, "w " * 9_000, "long"),
        *((-2, text, "odd") for text in EDGE_CASE_TEXTS),
    ]
    documents_df = make_df_with_conflicting_columns(spark, rows, SINGLE_SOURCE_SCHEMA)
    weights = {"hot": 1, "b": 3, "tiny": 2, None: 2, "odd": 1}
    mix = plan_mix(compute_corpus_stats(documents_df), weights)
    selection = mix.selection().collect()
    words_by_source = Counter()
    for _, (source,), size, copies in selection:
        words_by_source[source] += size * copies
    assert Counter((row.doc_id, row.size) for row in selection) == Counter(
        (row[0], len(tokenize(row[1]))) for row in rows
    )
    assert max(row.copies for row in selection) == 3
    for source, size, target, routed in mix.sources.collect():
        assert (
            abs(words_by_source[source] - target) <= 21
            and routed == round(target)
            and target <= 3 * size
        )

    mixed_df = plan_mix(
        compute_corpus_stats(documents_df.repartition(7)), weights
    ).apply(documents_df)
    assert mixed_df.columns == [*documents_df.columns, "copy_no"]
    assert_rows_equal(
        mixed_df.select("doc_id", "copy_no"),
        [(row.doc_id, i + 1) for row in selection for i in range(row.copies)],
    )


def test_shared_documents_are_assigned_to_source_without_exclusive_documents(spark):
    memberships = [["a"]] * 50 + [["b", "a", "b"]] * 50 + [[], None]
    documents_df = make_df_with_conflicting_columns(
        spark,
        [(doc_id, "w w", sources) for doc_id, sources in enumerate(memberships)],
        MULTI_SOURCE_SCHEMA,
    )
    mix = plan_mix(compute_corpus_stats(documents_df), {"a": 1, "b": 1}, total=200)
    assert_rows_equal(
        mix.selection().select("doc_id", "copies"),
        [(doc_id, int(doc_id < 100)) for doc_id in range(102)],
    )


def test_rejects_high_cardinality_source_column(spark):
    with pytest.raises(ValueError, match="distinct values"):
        compute_corpus_stats(
            make_df_with_conflicting_columns(
                spark,
                [(doc_id, "w", str(doc_id)) for doc_id in range(5)],
                SINGLE_SOURCE_SCHEMA,
            ),
            max_patterns=4,
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    documents_df = make_df_with_conflicting_columns(spark, rows, SINGLE_SOURCE_SCHEMA)
    mix = plan_mix(compute_corpus_stats(documents_df), {None: 1})
    assert mix.selection().count() == len(rows) and mix.apply(documents_df).count() == 0
