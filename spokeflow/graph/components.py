"""Connected components via iterative graph contraction, and shared contraction helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from spokeflow.hot_keys import with_group_min_and_count
from spokeflow.scratch import discard, materialize, materialize_with_count

# With a fixed node ordering, a hub's entire neighbourhood merges in two steps. Reseeding the hash
# periodically limits the impact of a poor ordering.
_STEPS_PER_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node id as ``group_id``, and its ``group_size``.

    Edges are treated as undirected, and a self-loop only adds its node to the graph. Each step
    merges every node into its lowest-hash neighbour, which shrinks even a long chain by a
    constant factor (Bögeholz et al., "In-database connected component analysis", 2020). Fully contracted
    components drop out, so the total number of rows read is a small multiple of the edge count.
    """
    steps = _compute_contraction_steps(edges)
    labels = materialize(
        reduce(lambda acc, step: relabel(step, "label", acc), reversed(steps))
    )
    discard(*steps)
    return labels_to_groups(labels)


def compute_locality_paths(edges: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``path`` of contraction labels, coarsest first. Sorting by it co-locates neighbours."""

    def extend_paths(parent_paths: DataFrame, step: DataFrame) -> DataFrame:
        joined = step.join(parent_paths.toDF("label", "path"), "label", "left")
        return joined.select(
            "node", array_append(coalesce("path", array()), col("label")).alias("path")
        )

    steps = _compute_contraction_steps(edges)
    roots = steps[-1].select("node", array("label").alias("path"))
    paths = materialize(reduce(extend_paths, reversed(steps[:-1]), roots))
    discard(*steps)
    return paths


def to_undirected_edges(edges: DataFrame, *keep: str) -> DataFrame:
    """Canonicalize edges so that ``source <= target``."""
    return edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
        *keep
    )


def symmetrize_edges(edges: DataFrame, *keep: str) -> DataFrame:
    """Emit each edge in both directions, as ``node`` and ``neighbour`` columns."""
    directions = [("source", "target"), ("target", "source")]
    pairs = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select(inline(array(*pairs)), *keep)


def relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its ``label``, leaving unlabelled nodes unchanged."""
    labelled = df.join(
        labels.select("node", "label").toDF(node_col, "new_label"), node_col, "left"
    )
    return labelled.withColumn(node_col, coalesce("new_label", node_col)).select(
        *df.columns
    )


def contract_edges(edges: DataFrame, labels: DataFrame, *keep: str) -> DataFrame:
    """Replace both endpoints of each edge with their labels and canonicalize the direction."""
    return to_undirected_edges(
        relabel(relabel(edges, "source", labels), "target", labels), *keep
    )


def labels_to_groups(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with its label's minimum node id as ``group_id`` and node count as ``group_size``."""
    grouped = with_group_min_and_count(
        labels, "label", "node", "group_id", "group_size"
    )
    return grouped.select("node", "group_id", "group_size")


def _compute_contraction_steps(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain, returning each step's ``node`` to ``label`` mapping."""
    active_edges = materialize(to_undirected_edges(edges).distinct())
    edge_count = None
    steps = []
    while edge_count != 0:
        seed = len(steps) // _STEPS_PER_ORDER
        min_node = when(
            _hash_rank("neighbour", seed) < _hash_rank("node", seed), col("neighbour")
        ).otherwise(col("node"))
        candidates = symmetrize_edges(active_edges).select(
            "node", min_node.alias("label")
        )
        steps.append(
            materialize(
                candidates.groupBy("node").agg(
                    min_by("label", _hash_rank("label", seed)).alias("label")
                )
            )
        )
        contracted_edges = contract_edges(active_edges, steps[-1]).filter(
            col("source") != col("target")
        )
        remaining_edges, edge_count = materialize_with_count(
            contracted_edges.distinct()
        )
        discard(active_edges)
        active_edges = remaining_edges
    discard(active_edges)
    return steps


def _hash_rank(node_col: str, seed: int) -> Column:
    """Return a seeded hash for ordering nodes. There are no ties, as the hash is bijective on 64-bit integers."""
    return xxhash64(lit(seed), node_col)
