"""PageRank and shortest paths on directed edges with a ``weight``.

Edges are partitioned into blocks by source. In each iteration, every block runs independently to
local convergence. The result doesn't depend on the partitioning, but fewer cross-block edges mean
fewer iterations, so blocks follow the clusters found by graph contraction.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count_if,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
)

from spokeflow.graph import kernels
from spokeflow.graph.components import compute_locality_paths
from spokeflow.scratch import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from spokeflow.session import task_count

EDGES_PER_TASK = 250_000
_MIXING_HISTORY_SIZE = 6
# Anderson mixing is disabled after this many iterations, because only plain iteration is guaranteed to converge.
_LAST_MIXING_PASS = 60


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``: its stationary probability under a random walk.

    One walk starts at every node and ends at its first teleport, so scores are proportional to the
    expected visits. ``tolerance`` bounds the relative error of every node's visits.

    Each iteration starts from the combination of recent results that minimizes the residual (Anderson
    acceleration), which saves most of the iterations that walks through a hub would otherwise need.
    """
    blocks = _EdgeBlocks(edges, edges_per_task)
    out_weights = blocks.edges.select(
        col("source").alias("node"), col("weight").alias("out_weight")
    )
    by_node = out_weights.union(blocks.edges.select("target", lit(0))).groupBy("node")
    initial_history = {"past_visits": lit([1.0]), "past_pending": lit([1.0])}
    history = materialize(
        by_node.agg(F.sum("out_weight").alias("out_weight")).withColumns(
            initial_history
        )
    )
    push_kernel, mixing_weights = partial(
        kernels.push_visits, damping=damping, tolerance=tolerance / 1000
    ), [1.0]
    for iteration in count():
        state = history.withColumns(
            {
                name: _weighted_history_sum(f"past_{name}", mixing_weights)
                for name in ("visits", "pending")
            }
        )
        sources = state.select("node", "out_weight", "pending")
        contributions = blocks.apply(
            push_kernel, sources, "node BIGINT, arrived DOUBLE, not_passed_on DOUBLE"
        )
        history_size = (
            min(len(mixing_weights) + 1, _MIXING_HISTORY_SIZE)
            if iteration < _LAST_MIXING_PASS
            else 1
        )
        products = (
            f"sum(past_pending[{i}] * past_pending[{j}])"
            for i in range(history_size)
            for j in range(history_size)
        )
        previous_history = history
        history, metrics = materialize_with_metrics(
            _update_score_history(state, contributions, history_size),
            unsettled=count_if(F.abs(col("past_pending")[0]) > tolerance),
            visits=F.sum(col("past_visits")[0]),
            products=array(*map(expr, products)),
        )
        discard(previous_history)
        if not metrics["unsettled"]:
            blocks.discard()
            return history.select(
                "node", (col("past_visits")[0] / lit(metrics["visits"])).alias("score")
            )
        mixing_weights = _solve_mixing_weights(
            np.reshape(metrics["products"], (history_size, history_size))
        )


def _update_score_history(
    state: DataFrame, contributions: DataFrame, history_size: int
) -> DataFrame:
    """Prepend an iteration's result to each node's history. Walks end at dangling nodes."""
    totals = contributions.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in ("arrived", "not_passed_on")]
    )
    latest_values = {
        "past_visits": col("visits") + col("arrived"),
        "past_pending": when(col("out_weight") > 0, col("not_passed_on")).otherwise(
            0.0
        ),
    }
    history_cols = [
        F.slice(array_prepend(name, value), 1, history_size).alias(name)
        for name, value in latest_values.items()
    ]
    return (
        state.join(totals, "node", "left")
        .fillna(0.0, totals.columns[1:])
        .select("node", "out_weight", *history_cols)
    )


def _weighted_history_sum(history_col: str, weights: list[float]) -> Column:
    return sum(col(history_col)[lag] * weight for lag, weight in enumerate(weights))


def _solve_mixing_weights(products: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, of the minimum-norm combination of vectors with Gram matrix ``products``."""
    scale = 1 / np.sqrt(products.diagonal())
    regularized = products * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    return (weights / weights.sum()).tolist()


def shortest_paths(
    edges: DataFrame, origins: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` reachable from ``origins`` with its shortest ``distance`` from any of them."""
    blocks = _EdgeBlocks(edges, edges_per_task)
    state = materialize(
        origins.select("node", lit(0.0).alias("distance"), lit(True).alias("is_open"))
    )
    while True:
        active_blocks = blocks.holding(state.filter("is_open"))
        relaxed = blocks.apply(
            kernels.relax_distances,
            state,
            "node BIGINT, distance DOUBLE",
            active_blocks,
        )
        # Reopen nodes whose distance improved so that other blocks can propagate it. A tie leaves the node closed.
        updates = relaxed.withColumn("is_open", lit(True))
        candidates = state.withColumn("is_open", lit(False)).union(updates)
        best = candidates.groupBy("node").agg(
            F.min(struct("distance", "is_open")).alias("best")
        )
        previous_state = state
        state, metrics = materialize_with_metrics(
            best.select("node", "best.*"), open_nodes=count_if("is_open")
        )
        discard(previous_state)
        if not metrics["open_nodes"]:
            blocks.discard()
            return state.drop("is_open")


class _EdgeBlocks:
    """Edges range-partitioned into blocks of roughly equal size. A hub's edges may span several blocks."""

    def __init__(self, edges: DataFrame, edges_per_task: int):
        edges, edge_count = materialize_with_count(
            edges.select("source", "target", "weight")
        )
        paths = compute_locality_paths(edges)
        block_count = max(
            math.ceil(edge_count / edges_per_task), task_count(edges.sparkSession), 2
        )
        edges_with_path = edges.join(paths.toDF("source", "path"), "source")
        partitioned = edges_with_path.repartitionByRange(
            block_count, "path", "source", "target"
        ).drop("path")
        self.edges = materialize(partitioned.withColumn("block", spark_partition_id()))
        self._sources = materialize(
            self.edges.select("block", "source").distinct().toDF("block", "node")
        )
        discard(edges, paths)

    def holding(self, nodes: DataFrame) -> DataFrame:
        """Return the blocks that contain an outgoing edge of any of ``nodes``."""
        return self._sources.join(nodes, "node", "left_semi").select("block").distinct()

    def apply(
        self,
        kernel: Callable,
        state: DataFrame,
        schema: str,
        active_blocks: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``kernel`` with each block's edges and the state of their source nodes."""
        edges, sources = self.edges, self._sources.join(state, "node")
        if active_blocks is not None:
            edges, sources = (
                df.join(active_blocks, "block", "left_semi") for df in (edges, sources)
            )
        cogrouped = edges.groupBy("block").cogroup(sources.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block_edges, node_state: kernel(block_edges, node_state), schema
        )

    def discard(self) -> None:
        """Release the materialized block tables."""
        discard(self.edges, self._sources)
