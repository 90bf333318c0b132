import random
from itertools import combinations

import pytest

from spokeflow.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df_with_conflicting_columns,
    make_random_text,
    make_corpus_with_duplicates,
)

FINGERPRINTS_SCHEMA = "doc_id BIGINT, fingerprint BIGINT"


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple]:
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    ]
    component_ids = brute_force.connected_components(fingerprints, edges)
    return [
        (doc_id, value - (value >> 63 << 64), component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_fingerprints_and_groups_match_brute_force(spark):
    corpus = make_corpus_with_duplicates()
    expected = cluster_fingerprints(
        {doc_id: brute_force.simhash(text) for doc_id, text in corpus}, 4
    )
    assert_rows_equal(
        find_near_duplicate_groups(make_df_with_conflicting_columns(spark, corpus)),
        expected,
    )


@pytest.mark.parametrize(
    "max_distance, segments, block_rows", [(4, 3, 5), (4, 2, 1024), (2, 5, 1)]
)
def test_finds_all_edges_regardless_of_which_bits_differ(
    spark, max_distance, segments, block_rows
):
    rng, values = random.Random(segments), []

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(400):
        values += [
            value := rng.getrandbits(64),
            flip_random_bits(value, max_distance + rng.randint(0, 1)),
        ]
    values += [flip_random_bits(values[0], rng.randint(0, 5)) for _ in range(300)]
    expected = cluster_fingerprints(
        dict(zip(rng.sample(range(10**6), len(values)), values)), max_distance
    )
    fingerprints_df = make_df_with_conflicting_columns(
        spark, [row[:2] for row in expected], FINGERPRINTS_SCHEMA
    )
    assert_rows_equal(
        group_fingerprints(fingerprints_df, max_distance, segments, block_rows),
        expected,
    )


def test_null_ids_do_not_create_edges(spark):
    rows = [(1, 0), (1, 0), (None, 0), (None, 0x0F), (2, 0xFF), (3, None)]
    expected = [
        (1, 0, 1),
        (1, 0, 1),
        (None, 0, 1),
        (None, 0x0F, None),
        (2, 0xFF, 2),
        (3, None, None),
    ]
    assert_rows_equal(
        group_fingerprints(
            make_df_with_conflicting_columns(spark, rows, FINGERPRINTS_SCHEMA)
        ),
        expected,
    )


def test_keeps_one_row_per_group(spark):
    text = make_random_text(random.Random(1), 100)
    other_text = make_random_text(random.Random(2), 100)
    documents_df = make_df_with_conflicting_columns(
        spark,
        [
            (5, text),
            (3, text.upper()),
            (3, text.upper()),
            (None, text),
            (9, other_text),
            (8, None),
            (7, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(3, text.upper()), (9, other_text), (7, "")],
    )


def test_duplicate_ids_do_not_create_edges(spark):
    rows = [(1, 0), (5, 1), (5, -1), (7, -2)]
    assert_rows_equal(
        group_fingerprints(
            make_df_with_conflicting_columns(spark, rows, FINGERPRINTS_SCHEMA)
        ),
        [(1, 0, 1), (5, 1, 1), (5, -1, 5), (7, -2, 5)],
    )


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    text, other_text, third_text = (
        make_random_text(random.Random(seed), 100) for seed in range(3)
    )
    documents_df = make_df_with_conflicting_columns(
        spark,
        [
            (1, text),
            (5, text),
            (5, other_text),
            (8, third_text),
            (8, third_text.upper()),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df).selectExpr(
        "doc_id", "lower(text)"
    )
    assert_rows_equal(deduplicated_df, [(1, text), (5, other_text), (8, third_text)])


def test_partial_deduplication_runs_before_text_is_shuffled(spark, capsys):
    drop_near_duplicates(
        spark.range(100).selectExpr("id % 2 AS doc_id", "string(id % 2) AS text")
    ).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    partial_limit_index = next(
        i
        for i, line in enumerate(plan_lines)
        if "WindowGroupLimit" in line and "Partial" in line
    )
    scan_index = next(i for i, line in enumerate(plan_lines) if "Range (0, 100" in line)
    assert partial_limit_index < scan_index
    assert not any(
        "Exchange" in line or "Join" in line
        for line in plan_lines[partial_limit_index:scan_index]
    )


def test_handles_empty_input(spark):
    assert (
        drop_near_duplicates(make_df_with_conflicting_columns(spark, [])).count() == 0
    )
