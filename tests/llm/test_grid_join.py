import math

import numpy as np
import pytest

from spokeflow.llm.grid_join import (
    find_candidate_block_pairs,
    find_similarity_groups,
    choose_tile_size,
    group_pairs_by_tile,
)
from tests.compare import assert_rows_equal
from tests.llm.brute_force import connected_components
from tests.llm.corpora import make_df_with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize(
    "dimensions, threshold, block_rows", [(3, 0.999, 16), (48, 0.95, 1100)]
)
def test_matches_brute_force(spark, dimensions, threshold, block_rows):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(500, dimensions))
    noisy_vectors = centroids[rng.integers(0, 30, 600)] + rng.normal(
        0, 0.23, (600, dimensions)
    )
    vectors = rng.permutation(
        np.vstack([centroids, noisy_vectors, centroids[[0] * 400], 3 * centroids[:20]])
    )
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]
    vectors_df = make_df_with_conflicting_columns(
        spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    assert (
        sorted(
            find_similarity_groups(
                vectors_df, threshold, block_rows=block_rows
            ).collect()
        )
        == expected
    )


def test_handles_edge_case_vectors_and_cosine_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
    ]
    rows += [
        (3, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (4, [19.0, 5.0, 3.0, 2.0, 1.0]),
        (5, [18.99999, -5.0, -3.0, -2.0, -1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (5, *range(10, 18))] + [
        (None, 0, None, False),
        (1, 2, 1, True),
    ]
    expected += [(2, 2, 1, False), (2, 2, 1, False), (3, 1, 3, True), (4, 1, 3, False)]
    assert_rows_equal(
        find_similarity_groups(
            make_df_with_conflicting_columns(spark, rows, VECTORS_SCHEMA), block_rows=2
        ),
        expected,
    )


def test_duplicate_ids_do_not_merge_groups(spark):
    rows = [(1, [1.0, 0.0]), (5, [1.0, 0.1]), (5, [0.0, 1.0]), (7, [0.1, 1.0])]
    expected = [(1, 1, 1, True), (5, 1, 1, False), (5, 1, 5, True), (7, 1, 5, False)]
    assert_rows_equal(
        find_similarity_groups(
            make_df_with_conflicting_columns(spark, rows, VECTORS_SCHEMA)
        ),
        expected,
    )


def test_distant_blocks_are_never_paired(spark):
    bounding_boxes_df = spark.range(100).selectExpr(
        "id AS interval", "array(double(id)) AS low", "array(id + 0.9d) AS high"
    )
    assert_rows_equal(
        find_candidate_block_pairs(bounding_boxes_df, 100, 0.1),
        [(i, i) for i in range(100)] + [(i, i + 1) for i in range(99)],
    )


def test_tiles_cover_each_pair_once_without_duplicate_blocks_per_tile(spark):
    pairs = [(left, right) for right in range(12) for left in range(right + 1)]
    tile_blocks_df = group_pairs_by_tile(
        make_df_with_conflicting_columns(spark, pairs, "one BIGINT, other BIGINT"), 4
    )
    assert_rows_equal(
        tile_blocks_df.selectExpr("`interval`", "explode(partners)"), pairs
    )
    assert tile_blocks_df.count() == 3 * 4 + 3 * 8


def test_tile_size_is_limited_by_memory_and_parallelism():
    assert choose_tile_size(block_count=10**6, block_bytes=8 << 20, tasks=1000) == 4
    assert choose_tile_size(block_count=12, block_bytes=1, tasks=8) == 3
    assert choose_tile_size(block_count=0, block_bytes=1 << 30, tasks=8) == 1


def test_handles_empty_input(spark):
    assert (
        find_similarity_groups(
            make_df_with_conflicting_columns(spark, [], VECTORS_SCHEMA)
        ).count()
        == 0
    )
