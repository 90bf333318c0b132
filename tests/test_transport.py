"""Tests for min-cost flows, checked against brute force, and the nightly rebalancing moves derived from them."""

import random
from collections import Counter
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from spokeflow.graph import transport
from spokeflow.graph.transport import compute_min_cost_flows
from spokeflow.operators.network import rebalancing_moves
from spokeflow.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_rows_equal

NUM_NODES = 20
LINKS = "source INT, target INT, length DOUBLE"
MOVES = "case INT, source INT, target INT"
TRIPS_SCHEMA = (
    "departure STRING, departure_id BIGINT, return_id BIGINT, distance DOUBLE"
)


def all_pairs_distances(lengths: dict[tuple[int, int], float]) -> np.ndarray:
    distances = np.where(np.eye(NUM_NODES), 0.0, np.inf)
    for (source, target), length in lengths.items():
        distances[source, target] = distances[target, source] = length
    for via in range(NUM_NODES):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])
    return distances


def net_flow_by_node(flows) -> Counter:
    net_flow = Counter()
    for source, target, units in flows:
        net_flow.update({source: units, target: -units})
    return net_flow


@pytest.mark.parametrize("factor", [1.0, 1.1])
def test_flows_preserve_net_flow_with_cost_within_factor_of_optimum(spark, factor):
    rng = random.Random(3)
    pairs = [
        tuple(sorted(rng.sample(nodes, 2)))
        for nodes in [range(15)] * 45 + [range(15, NUM_NODES)] * 8
    ]
    lengths = {pair: rng.choice([1.0, 2.0, rng.uniform(0.1, 9), 1e6]) for pair in pairs}
    cases = [
        [pair[:: rng.choice([1, -1])] for pair in rng.choices(pairs, k=6)]
        for _ in range(80)
    ]
    edges = make_df(
        spark,
        [(*pair, length) for pair, length in lengths.items()],
        "source INT, target INT, length DOUBLE",
    )
    move_rows = [(case, *move) for case, moves in enumerate(cases) for move in moves]
    flow_rows = compute_min_cost_flows(
        edges, make_df(spark, move_rows, "case INT, source INT, target INT"), factor
    ).collect()

    assert len({row[:3] for row in flow_rows}) == len(flow_rows)
    assert all(
        row.units > 0 and row.length == lengths[tuple(sorted(row[1:3]))]
        for row in flow_rows
    )
    distances = all_pairs_distances(lengths)
    for case, moves in enumerate(cases):
        flows, (sources, targets) = [row for row in flow_rows if row.case == case], zip(
            *moves
        )
        assert net_flow_by_node(row[1:4] for row in flows) == net_flow_by_node(
            (*move, 1) for move in moves
        )
        optimal_cost = distances[sources, list(permutations(targets))].sum(axis=1).min()
        assert (
            sum(row.units * row.length for row in flows) <= factor * optimal_cost + 1e-6
        )


def test_shortest_path_with_many_hops_needs_no_extra_materializations(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_with_call_limit(df):
        materialized_dfs.append(df)
        assert len(materialized_dfs) <= 5
        return materialize(df)

    monkeypatch.setattr(transport, "materialize", materialize_with_call_limit)
    edges = make_df(
        spark, [(0, 60, 1000.0), *((node, node + 1, 1.0) for node in range(60))], LINKS
    )
    flows = compute_min_cost_flows(edges, make_df(spark, [(7, 0, 60)] * 3, MOVES))
    assert_rows_equal(flows, [(7, node, node + 1, 3, 1.0) for node in range(60)])


def test_each_case_is_solved_once_across_batches(spark):
    edges = make_df(spark, [(0, leaf, 1.0) for leaf in range(1, 5001)], LINKS)
    moves = [
        (case, *endpoints)
        for case in range(1, 601)
        for endpoints in [(case, 0), (0, case + 1000)]
    ]
    assert_rows_equal(
        compute_min_cost_flows(edges, make_df(spark, moves, MOVES)),
        [(*move, 1, 1.0) for move in moves],
    )


def test_large_edge_lengths_do_not_overflow_or_mask_shortest_paths(spark):
    edges = make_df(
        spark,
        [(0, 1, 1.0), (1, 2, 1.0), (0, 2, 9.0), (2, 3, 1.7e308), (3, 4, 1.7e308)],
        LINKS,
    )
    flows = compute_min_cost_flows(
        edges, make_df(spark, [(0, 0, 2), (1, 2, 3), (1, 3, 4)], MOVES)
    )
    assert_rows_equal(
        flows.drop("length"), [(0, 0, 1, 1), (0, 1, 2, 1), (1, 2, 3, 1), (1, 3, 4, 1)]
    )


def test_empty_input_produces_no_rebalancing_moves(spark):
    assert rebalancing_moves(make_df(spark, [], TRIPS_SCHEMA)).count() == 0


def test_rebalancing_reverses_daily_net_flow_along_shortest_paths(spark):
    trips = [
        # Two bikes take the longer direct edge from 1 to 3 (one with a null distance) and are moved back via 2.
        ("2024-05-01 23:59:59", 1, 3, 900.0),
        ("2024-05-01", 1, 3, None),
        # Trips without a valid departure define edges but do not contribute to net flow.
        ("junk", 1, 2, 100.0),
        (None, 2, 1, 5000.0),
        (None, 3, 2, 200.0),
        # A cycle has zero net flow, so only the duplicate row needs rebalancing.
        ("2024-05-02", 1, 2, float("nan")),
        ("2024-05-02", 3, 1, float("inf")),
        *[("2024-05-02", 2, 3, -1.0)] * 2,
        # These trips match no edge: zero distance, self-loop and null station ID.
        ("2024-05-03", 3, 4, 0.0),
        ("2024-05-03", 1, 1, 50.0),
        ("2024-05-03", None, 1, 50.0),
    ]
    may_1, may_2 = date(2024, 5, 1), date(2024, 5, 2)
    expected = [
        (may_1, 3, 2, 2, 200.0),
        (may_1, 2, 1, 2, 100.0),
        (may_2, 3, 2, 1, 200.0),
    ]
    assert_rows_equal(rebalancing_moves(make_df(spark, trips, TRIPS_SCHEMA)), expected)


def test_factor_below_one_raises(spark):
    with pytest.raises(ValueError, match="at least 1"):
        rebalancing_moves(make_df(spark, [], TRIPS_SCHEMA), factor=0.9)
