"""Test the graph algorithms against brute-force references, with default settings and finer partitioning."""

import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from spokeflow.graph import walks
from spokeflow.graph.communities import communities
from spokeflow.graph.components import connected_components
from spokeflow.graph.walks import EDGES_PER_TASK, page_rank, shortest_paths
from spokeflow.paths import list_child_names
from spokeflow.plans import network
from spokeflow.scratch import discard, materialize, get_checkpoint_folder
from tests.builders import make_df
from tests.compare import assert_rows_equal, connect_duckdb

EDGES_SCHEMA = "source BIGINT, target BIGINT, weight BIGINT"


def make_clustered_edges(
    seed: int, num_clusters: int = 6, cluster_size: int = 8
) -> list[tuple[int, int, int]]:
    """Generate dense clusters with few edges between them and a hub, node 0, linked to most clusters."""
    rng, weights = random.Random(seed), Counter()
    for _ in range(num_clusters * cluster_size * 6):
        cluster = rng.randrange(num_clusters) * 100
        weights[
            cluster + rng.randrange(cluster_size), cluster + rng.randrange(cluster_size)
        ] += rng.randint(1, 9)
    for cluster in range(1, num_clusters - 1):
        weights[0, cluster * 100] += 3
        weights[cluster * 100 + 1, rng.randrange(num_clusters - 1) * 100] += 1
    return [(*endpoints, weight) for endpoints, weight in weights.items()]


def detect_communities(spark, edges) -> dict[int, int]:
    return dict(
        communities(make_df(spark, edges, EDGES_SCHEMA)).drop("group_size").collect()
    )


def modularity(edges, labels) -> float:
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = 0
    volume = Counter()
    for source, target, weight in edges:
        internal_weight += weight * (labels[source] == labels[target])
        volume[labels[source]] += weight
        volume[labels[target]] += weight
    return internal_weight / total_weight - sum(
        (degree_sum / 2 / total_weight) ** 2 for degree_sum in volume.values()
    )


def greedy_modularity(edges) -> float:
    """Return the modularity reached by merging the best pair of communities until no merge improves it."""
    labels = {node: node for *endpoints, _ in edges for node in endpoints}
    total_volume = 2 * sum(weight for *_, weight in edges)
    while True:
        pair_weights, volume = Counter(), Counter()
        for source, target, weight in edges:
            label_a, label_b = sorted((labels[source], labels[target]))
            pair_weights[label_a, label_b] += weight
            volume[label_a] += weight
            volume[label_b] += weight
        gains = [
            (weight * total_volume - volume[a] * volume[b], a, b)
            for (a, b), weight in pair_weights.items()
            if a != b
        ]
        gain, new_label, old_label = max(gains, default=(0, 0, 0))
        if gain <= 0:
            return modularity(edges, labels)
        labels = {
            node: new_label if label == old_label else label
            for node, label in labels.items()
        }


def exact_page_rank(edges) -> dict[int, float]:
    nodes = sorted({node for *endpoints, _ in edges for node in endpoints})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def read_trip_edges(data_dir: str) -> list[tuple[int, int, int]]:
    query = "SELECT departure_id, return_id, count(*) FROM raw_trips GROUP BY ALL"
    return [
        edge
        for edge in connect_duckdb(data_dir).sql(query).fetchall()
        if None not in edge
    ]


def test_connected_components_of_long_shuffled_chains(spark):
    ids = random.Random(0).sample(range(-(10**15), 10**15), 400)
    chains = [ids[:300], ids[300:399], ids[399:]]
    edges = [(*pair, 1) for chain in chains for pair in zip(chain, chain[1:] or chain)]
    expected = [(node, min(chain), len(chain)) for chain in chains for node in chain]
    assert_rows_equal(
        connected_components(make_df(spark, edges, EDGES_SCHEMA)), expected
    )


def test_communities_approach_greedy_modularity_and_ignore_edge_order(spark):
    edges = make_clustered_edges(1)
    labels = detect_communities(spark, edges)
    assert labels == detect_communities(
        spark, random.Random(0).sample(edges, len(edges))
    )
    assert modularity(edges, labels) >= 0.95 * greedy_modularity(edges)
    assert all(
        label == min(node for node in labels if labels[node] == label)
        for label in labels.values()
    )
    assert all((node >= 500) == (label >= 500) for node, label in labels.items())


def test_joins_per_plan_stay_bounded_across_merge_iterations(spark, monkeypatch):
    join_counts = []

    def count_joins_and_materialize(df):
        join_counts.append(
            df._jdf.queryExecution().analyzed().toString().count("Join ")
        )
        return materialize(df)

    monkeypatch.setattr(
        "spokeflow.graph.communities.materialize", count_joins_and_materialize
    )
    # Edge weights increase along the chain, so each iteration merges only one more node.
    chain = [(node, node + 1, 3**node) for node in range(10)]
    labels = detect_communities(spark, [*chain, (100, 101, 10**9)])
    assert max(join_counts) <= 3
    assert labels == dict.fromkeys(range(11), 0) | {100: 100, 101: 100}


def test_communities_approach_greedy_modularity_on_small_random_graphs(spark):
    def compute_modularity_shortfall(seed: int) -> float:
        rng = random.Random(seed)
        num_nodes = rng.randint(3, 20)
        edges = [
            (*rng.sample(range(num_nodes), 2), rng.randint(1, 5))
            for _ in range(num_nodes * rng.randint(1, 12))
        ]
        return 0.95 * greedy_modularity(edges) - modularity(
            edges, detect_communities(spark, edges)
        )

    with ThreadPoolExecutor(6) as pool:
        assert max(pool.map(compute_modularity_shortfall, range(12))) <= 1e-12


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 6])
def test_page_rank_with_split_hub_self_loops_and_dangling_nodes(spark, edges_per_task):
    hub_edges = [(0, leaf, leaf) for leaf in range(1, 15)]
    edges = [
        *hub_edges,
        (1, 1, 5),
        (1, 2, 1),
        (2, 1, 30),
        (2, 0, 1),
        (2, 14, 40),
        (20, 21, 1),
        (21, 20, 1),
        (30, 0, 1),
    ]
    scores = dict(
        page_rank(
            make_df(spark, edges, EDGES_SCHEMA), edges_per_task=edges_per_task
        ).collect()
    )
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-8)


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 30])
def test_shortest_paths(spark, edges_per_task):
    chain = [(node, node + 1, 1) for node in range(1000, 1060)]
    edges = [*make_clustered_edges(2), (101, 1000, 1), *chain, (0, 1050, 500)]
    distances = defaultdict(lambda: np.inf, {0: 0.0})
    for _ in edges:
        for source, target, weight in edges:
            distances[target] = min(distances[target], distances[source] + weight)
    actual_df = shortest_paths(
        make_df(spark, edges, EDGES_SCHEMA),
        make_df(spark, [(0,)], "node BIGINT"),
        edges_per_task,
    )
    assert_rows_equal(
        actual_df,
        [(node, distance) for node, distance in distances.items() if distance < np.inf],
    )


def test_shortest_paths_on_long_chain_converges_quickly_and_cleans_up_checkpoints(
    spark, monkeypatch
):
    ids = random.Random(0).sample(range(10**15), 1000)
    discard_calls = []
    monkeypatch.setattr(
        walks, "discard", lambda *dfs: discard_calls.append(discard(*dfs))
    )
    edges_df = make_df(spark, [(*pair, 1) for pair in zip(ids, ids[1:])], EDGES_SCHEMA)
    checkpoints_before = list_child_names(spark, get_checkpoint_folder(spark))
    assert_rows_equal(
        shortest_paths(edges_df, make_df(spark, [(ids[0],)], "node BIGINT")),
        zip(ids, map(float, range(1000))),
    )
    assert len(discard_calls) < 30
    assert (
        len(list_child_names(spark, get_checkpoint_folder(spark)))
        == len(checkpoints_before) + 1
    )


def test_station_flow_rank_matches_exact_page_rank_on_sample_data(spark, medium_data):
    scores = dict(network.station_flow_rank(spark, medium_data).collect())
    assert scores == pytest.approx(
        exact_page_rank(read_trip_edges(medium_data)), rel=1e-8
    )


def test_station_communities_approach_greedy_modularity_on_sample_data(
    spark, medium_data
):
    edges = [edge for edge in read_trip_edges(medium_data) if edge[0] != edge[1]]
    labels = dict(network.station_communities(spark, medium_data).collect())
    assert modularity(edges, labels) >= 0.98 * greedy_modularity(edges)
