"""Modularity-based community detection using parallel merging followed by local-move refinement.

On weakly structured graphs, the result is sensitive to the first merges. Multiple trials therefore run in
parallel on copies of the graph, with nodes keyed by ``trial`` and ``id``, and the best trial is selected.
"""

from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spokeflow.graph.components import (
    contract_edges,
    symmetrize_edges,
    labels_to_groups,
    relabel,
    to_undirected_edges,
)
from spokeflow.scratch import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from spokeflow.session import task_count

TRIALS = 8
# Refinement stops when an iteration's mean modularity gain across trials falls below this threshold.
_MIN_IMPROVEMENT = 1e-4
# Bounds task memory: each broadcast join in a plan needs a hash table, and larger graphs need more merge steps.
_STEPS_PER_BATCH = 3


def communities(edges: DataFrame, num_trials: int = TRIALS) -> DataFrame:
    """Detect high-modularity communities in a graph with an integer ``weight`` on each edge.

    Returns each ``node`` with its community's minimum node id as ``group_id``, and its ``group_size``.
    Communities never span connected components, and the result is deterministic.
    """
    replicated = _sum_edge_weights(to_undirected_edges(edges, "weight")).withColumn(
        "trial", explode(lit(list(range(num_trials))))
    )
    endpoints = [
        struct("trial", col(name).alias("id")).alias(name)
        for name in ("source", "target")
    ]
    repartitioned = replicated.select(*endpoints, "weight").repartition(
        task_count(edges.sparkSession)
    )
    trial_edges, metrics = materialize_with_metrics(
        repartitioned, weight=F.sum("weight")
    )
    total_degree = 2 * (metrics["weight"] or 1) / num_trials
    degrees = materialize(_compute_weighted_degrees(trial_edges))
    labels = _refine_communities(
        trial_edges,
        degrees,
        _merge_communities(trial_edges, degrees, total_degree),
        total_degree,
        num_trials * _MIN_IMPROVEMENT,
    )
    best_labels = labels.filter(
        col("node.trial") == _select_best_trial(trial_edges, labels, total_degree)
    )
    discard(trial_edges, degrees)
    return labels_to_groups(
        best_labels.select("node.id", "label.id").toDF("node", "label")
    )


def _merge_communities(
    trial_edges: DataFrame, degrees: DataFrame, total_degree: float
) -> DataFrame:
    """Merge communities until no merge improves modularity, and return each node's ``label``."""
    steps, edges, checkpoints = [], trial_edges, []
    while True:
        candidates, candidate_count = materialize_with_count(
            _find_merge_candidates(edges, total_degree)
        )
        if not candidate_count:
            break
        steps.append(materialize(_select_safe_merges(candidates)))
        edges = materialize(
            _sum_edge_weights(contract_edges(edges, steps[-1], "weight"))
        )
        discard(candidates, *checkpoints)
        checkpoints = [edges]
    labels = _apply_merge_steps(degrees.select("node"), steps)
    discard(candidates, *checkpoints, *steps)
    return labels


def _apply_merge_steps(nodes: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """Apply the merge steps in order and return each node's final ``label``."""
    labels = materialize(nodes.withColumn("label", col("node")))
    for batch in batched(steps, _STEPS_PER_BATCH):
        merged = reduce(
            lambda acc, merges: relabel(acc, "label", merges), batch, labels
        )
        prev_labels, labels = labels, materialize(merged)
        discard(prev_labels)
    return labels


def _find_merge_candidates(edges: DataFrame, total_degree: float) -> DataFrame:
    """Find each node's ``neighbour`` with the most significant positive modularity gain, if any.

    The gain is normalized so that hubs do not absorb too many nodes (Noack and Rotta, "Multi-level algorithms
    for modularity clustering", 2009). Every trial except the first applies a pseudorandom bias to each pair.
    """
    degrees = _compute_weighted_degrees(edges)
    degree_product = col("degree") * col("host_degree")
    scaled_weight = (col("weight") * total_degree).alias("pull")
    tie_break = xxhash64(least("node", "neighbour"), greatest("node", "neighbour"))
    bias = when(col("node.trial") == 0, 1.0).otherwise(0.8 + tie_break / 2.0**64)
    gain = bias * (scaled_weight - degree_product) / sqrt(degree_product)
    candidate = struct(
        gain.alias("gain"),
        tie_break.alias("tie_break"),
        "neighbour",
        scaled_weight,
        "degree",
        "host_degree",
    )
    return (
        _build_adjacency(edges)
        .join(degrees, "node")
        .join(degrees.toDF("neighbour", "host_degree"), "neighbour")
        .filter(gain > 0)
        .groupBy("node")
        .agg(F.max(candidate).alias("wish"))
        .select("node", "wish.*")
    )


def _select_safe_merges(candidates: DataFrame) -> DataFrame:
    """Select merges that improve modularity even when applied concurrently. Always includes the best pair."""
    # A node merges only into a higher-degree target that is not itself merging into another node.
    oriented = candidates.filter(
        _degree_sort_key("degree", "node")
        < _degree_sort_key("host_degree", "neighbour")
    )
    eligible = oriented.join(
        oriented.select(col("node").alias("neighbour")), "neighbour", "left_anti"
    )
    target_stats = eligible.groupBy("neighbour").agg(
        F.sum("degree").alias("guest_degree"),
        max_by("node", struct("gain", "node")).alias("first"),
    )
    # Accept each target's best candidate, plus any whose gain stays positive if all the others merge first.
    other_degree = col("host_degree") + col("guest_degree") - col("degree")
    has_guaranteed_gain = col("pull") > col("degree") * other_degree
    accepted = eligible.join(target_stats, "neighbour").filter(
        has_guaranteed_gain | (col("node") == col("first"))
    )
    return accepted.select("node", col("neighbour").alias("label"))


def _refine_communities(
    edges: DataFrame,
    degrees: DataFrame,
    labels: DataFrame,
    total_degree: float,
    min_gain: float,
) -> DataFrame:
    """Reassign nodes misplaced by early merges until an iteration's gain falls below ``min_gain``."""
    while True:
        candidates = _find_best_moves(edges, labels.join(degrees, "node"), total_degree)
        moves, metrics = materialize_with_metrics(
            _select_independent_moves(candidates), gain=zeroifnull(F.sum("gain"))
        )
        joined = labels.join(moves.select("node", "target"), "node", "left")
        prev_labels = labels
        labels = materialize(
            joined.select("node", coalesce("target", "label").alias("label"))
        )
        discard(prev_labels, moves)
        if metrics["gain"] < min_gain:
            return labels


def _find_best_moves(
    edges: DataFrame, nodes: DataFrame, total_degree: float
) -> DataFrame:
    """Find each node's best move from community ``home`` to ``target``, if its modularity ``gain`` is positive."""
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    neighbours = _build_adjacency(edges).join(
        nodes.select(col("node").alias("neighbour"), "label"), "neighbour"
    )
    candidates = neighbours.select("node", "label", "weight").union(
        nodes.select("node", "label", lit(0))
    )
    community_weights = candidates.groupBy("node", "label").agg(
        F.sum("weight").alias("weight")
    )
    is_current = col("label") == col("home")
    score = col("weight") * total_degree - col("degree") * (
        col("volume") - when(is_current, col("degree")).otherwise(0)
    )
    joined = community_weights.join(volumes, "label").join(
        nodes.withColumnRenamed("label", "home"), "node"
    )
    gain = 2 * (F.max(score) - F.max(when(is_current, score))) / total_degree**2
    target = max_by("label", struct(score, "label"))
    return (
        joined.groupBy("node", "home")
        .agg(target.alias("target"), gain.alias("gain"))
        .filter(col("gain") > 0)
    )


def _select_independent_moves(candidates: DataFrame) -> DataFrame:
    """Select moves that rank first in both their source and target communities, so their gains are additive."""
    community_moves = candidates.select(
        struct("gain", "node", "target").alias("move"), explode(array("home", "target"))
    )
    best_moves = community_moves.groupBy("col").agg(F.max("move").alias("move"))
    return best_moves.groupBy("move").count().filter(col("count") == 2).select("move.*")


def _select_best_trial(edges: DataFrame, labels: DataFrame, total_degree: float) -> int:
    internal_weight = when(col("node") == col("neighbour"), col("weight")).otherwise(0)
    by_community = symmetrize_edges(
        contract_edges(edges, labels, "weight"), "weight"
    ).groupBy("node")
    # Cast to decimal so the sum does not depend on aggregation order.
    contributions = by_community.agg(
        (F.sum(internal_weight) / total_degree - (F.sum("weight") / total_degree) ** 2)
        .cast("decimal(20, 18)")
        .alias("share")
    )
    modularities = contributions.groupBy("node.trial").agg(F.sum("share")).collect()
    return max(sorted(modularities), key=lambda row: row[1], default=[0])[0]


def _degree_sort_key(degree_col: str, node_col: str) -> Column:
    return struct(
        col(degree_col).alias("degree"), xxhash64(node_col).alias("tie_break")
    )


def _build_adjacency(edges: DataFrame) -> DataFrame:
    return symmetrize_edges(edges.filter(col("source") != col("target")), "weight")


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    return (
        symmetrize_edges(edges, "weight")
        .groupBy("node")
        .agg(F.sum("weight").cast("double").alias("degree"))
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
