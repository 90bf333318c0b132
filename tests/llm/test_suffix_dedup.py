import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeflow.llm import string_merge
from spokeflow.llm.string_merge import common_prefix, front_code, merge_runs
from spokeflow.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_rows_equal
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import (
    make_df_with_conflicting_columns,
    make_corpus_with_duplicates,
)

BYTE_STRINGS = st.lists(
    st.sampled_from([b"\0", b"a", b"b" * 20, b"\xff"]), max_size=5
).map(b"".join)


@given(st.lists(st.lists(BYTE_STRINGS).map(sorted), max_size=7))
def test_merge_runs_returns_sorted_order_and_common_prefix_lengths(runs):
    merged = list(merge_runs([front_code(run) for run in runs]))
    strings = [runs[run_index][position] for run_index, position, _ in merged]
    assert strings == sorted(string for run in runs for string in run)
    assert [prefix_length for *_, prefix_length in merged] == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    rng, match_lengths = random.Random(0), []
    runs = [
        front_code(sorted(b"p" * 500 + rng.randbytes(4) for _ in range(100)))
        for _ in range(8)
    ]

    def common_prefix_spy(left: bytes, right: bytes) -> int:
        match_lengths.append(common_prefix(left, right))
        return match_lengths[-1]

    monkeypatch.setattr(string_merge, "common_prefix", common_prefix_spy)
    total_prefix_length = sum(prefix_length for *_, prefix_length in merge_runs(runs))
    assert sum(match_lengths) == total_prefix_length - sum(
        sum(run.shared) for run in runs
    )


@pytest.mark.parametrize(
    "shard_bytes, suffixes_per_merge", [(1 << 22, 200_000), (5_000, 40)]
)
def test_matches_brute_force_with_and_without_hot_keys(
    spark, shard_bytes, suffixes_per_merge
):
    corpus = make_corpus_with_duplicates()
    deduplicated_df = remove_repeated_bytes(
        make_df_with_conflicting_columns(spark, corpus),
        400,
        shard_bytes,
        suffixes_per_merge,
    )
    assert_rows_equal(deduplicated_df, remove_repeated_substrings(corpus, 400))


def test_minimum_match_length_boundary(spark):
    rng, corpus = random.Random(3), []
    for length in [399, 400, 401] * 30:
        shared_text = rng.randbytes(300).hex()[:length]
        corpus += [
            (len(corpus) + i, f"{delimiter * rng.randrange(3)}{shared_text}{delimiter}")
            for i, delimiter in enumerate("<>")
        ]
    assert_rows_equal(
        remove_repeated_bytes(
            make_df_with_conflicting_columns(spark, corpus), shard_bytes=9_000
        ),
        remove_repeated_substrings(corpus, 400),
    )


@pytest.mark.parametrize("length", [1, 13])
def test_handles_dense_matches_null_ids_and_duplicate_rows(spark, length):
    rng = random.Random(length)
    corpus = [
        (doc_id, "".join(rng.choices("a\0ä", [5, 5, 1], k=rng.randrange(90))))
        for doc_id in range(60)
    ]
    corpus += [corpus[0], (None, "a text without an id")]
    assert_rows_equal(
        remove_repeated_bytes(
            make_df_with_conflicting_columns(spark, corpus), length, 700
        ),
        remove_repeated_substrings(corpus, length),
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "short")], [(1, random.Random(0).randbytes(400).hex())]],
)
def test_handles_input_without_repeated_substrings(spark, rows):
    assert_rows_equal(
        remove_repeated_bytes(make_df_with_conflicting_columns(spark, rows)),
        remove_repeated_substrings(rows, 400),
    )
