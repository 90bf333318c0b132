import random

import pytest

from spokeflow.llm.de_bruijn import remove_repeated_passages
from tests.compare import assert_rows_equal
from tests.llm.brute_force import remove_duplicate_windows
from tests.llm.corpora import (
    make_df_with_conflicting_columns,
    make_random_text,
    make_corpus_with_duplicates,
)


@pytest.mark.parametrize("shard_bytes", [3_000, 1 << 22])
def test_matches_brute_force(spark, shard_bytes):
    corpus = make_corpus_with_duplicates()
    assert_rows_equal(
        remove_repeated_passages(
            make_df_with_conflicting_columns(spark, corpus), 20, shard_bytes
        ),
        remove_duplicate_windows(corpus, 20),
    )


@pytest.mark.parametrize("window, vocabulary", [(2, 40), (7, 3)])
def test_handles_graph_with_many_branches_and_cycles(spark, window, vocabulary):
    rng = random.Random(window)
    corpus = [
        (doc_id, make_random_text(rng, rng.randrange(40), vocabulary))
        for doc_id in rng.sample(range(1000), 80)
    ]
    assert_rows_equal(
        remove_repeated_passages(
            make_df_with_conflicting_columns(spark, corpus), window, 500
        ),
        remove_duplicate_windows(corpus, window),
    )


def test_duplicate_rows_tie_and_null_ids_sort_last(spark):
    rows = [(None, "a b c d"), (4, "a b c"), (4, "a b c"), (4, "z a b c")]
    deduplicated_df = remove_repeated_passages(
        make_df_with_conflicting_columns(spark, rows), 3
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(None, "d"), (4, "a b c"), (4, "a b c"), (4, "z")],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "nothing here repeats at all")]])
def test_handles_input_without_duplicates(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(make_df_with_conflicting_columns(spark, rows), 3),
        remove_duplicate_windows(rows, 3),
    )
