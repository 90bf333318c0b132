"""Approximate min-cost flows for many cases on one graph, using the primal-dual method.

Joins reduce the moves to a surplus per case and node, and split the graph into connected components. Each task
gets the links of one component and a batch of its cases, so the number of jobs doesn't depend on case difficulty.

The solver routes surpluses along shortest paths, which also assigns each node a potential (dual price). Potentials
never differ across a link by more than its length, so they give a lower bound on the optimal cost. A case is solved
once its total flow is proven to cost at most ``factor`` times that bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokeflow.graph.components import connected_components, to_undirected_edges
from spokeflow.graph.kernels import solve_min_cost_flow
from spokeflow.scratch import discard, materialize
from spokeflow.session import task_count

_BATCH_KEYS = ["component", "batch"]
_LINK_KEYS = ["source", "target"]
# Links are replicated to every batch, so a batch needs enough cases and work (cases * links) to amortize the copy.
_CASES_PER_BATCH = 32
_WORK_PER_BATCH = 1_000_000
# Batch sizes are skewed. Extra partitions make it less likely that large batches share a task.
_PARTITIONS_PER_TASK = 4


def compute_min_cost_flows(
    links: DataFrame, moves: DataFrame, factor: float = 1.1
) -> DataFrame:
    """Compute near-minimum-cost flows per ``case``, with the same net flow at every node as its ``moves``.

    ``links`` has one row per pair of nodes, ``source < target``, with a positive ``length``; links are undirected and
    uncapacitated. A move takes one unit from ``source`` to ``target``, and is ignored if these aren't linked.
    Returns ``case``, ``source``, ``target``, ``units`` (above 0) and ``length``. A ``factor`` of 1 gives the optimum.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    links = materialize(links.select(*_LINK_KEYS, "length"))
    components = (
        connected_components(links)
        .select("node", "group_id")
        .toDF("source", "component")
    )
    component_links = materialize(links.join(components, "source"))
    surpluses = materialize(_compute_surpluses(component_links, moves))
    batch_counts = materialize(_compute_batch_counts(component_links, surpluses))

    batched_links = component_links.join(batch_counts, "component").withColumn(
        "batch", explode(sequence(lit(1), "batches"))
    )
    batched_surpluses = surpluses.join(batch_counts, "component").withColumn(
        "batch", pmod(xxhash64("case"), "batches") + 1
    )
    inputs = batched_links.select(
        *_BATCH_KEYS, *_LINK_KEYS, "length"
    ), batched_surpluses.select(*_BATCH_KEYS, "case", "node", "surplus")
    num_partitions = _PARTITIONS_PER_TASK * task_count(links.sparkSession)
    link_groups, case_groups = (
        df.repartition(num_partitions, *_BATCH_KEYS).groupBy(*_BATCH_KEYS)
        for df in inputs
    )
    dtypes = dict(moves.dtypes) | dict(links.dtypes)
    schema = "case {case}, source {source}, target {target}, units BIGINT, length {length}".format_map(
        dtypes
    )
    flows = materialize(
        link_groups.cogroup(case_groups).applyInArrow(
            lambda left, right: solve_min_cost_flow(left, right, factor), schema
        )
    )
    discard(links, component_links, surpluses, batch_counts)
    return flows


def _compute_surpluses(links: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the non-zero surplus (outflow minus inflow) per case and ``node``, counting only moves along links."""
    signed_moves = moves.withColumn(
        "moved", when(col("source") < col("target"), 1).otherwise(-1)
    )
    linked_moves = to_undirected_edges(signed_moves, "case", "moved").join(
        links, _LINK_KEYS
    )
    endpoints = [
        struct(col(endpoint).alias("node"), (sign * col("moved")).alias("surplus"))
        for endpoint, sign in zip(_LINK_KEYS, (1, -1))
    ]
    by_node = linked_moves.select(
        "component", "case", inline(array(*endpoints))
    ).groupBy("component", "case", "node")
    return by_node.agg(F.sum("surplus").alias("surplus")).filter(col("surplus") != 0)


def _compute_batch_counts(links: DataFrame, surpluses: DataFrame) -> DataFrame:
    """Return the number of ``batches`` to split the cases into, for each component that has a surplus."""
    case_counts = (
        surpluses.select("component", "case")
        .distinct()
        .groupBy("component")
        .agg(count("*").alias("cases"))
    )
    link_counts = links.groupBy("component").agg(count("*").alias("links"))
    batch_size = greatest(lit(_CASES_PER_BATCH), _WORK_PER_BATCH / col("links"))
    return case_counts.join(link_counts, "component").select(
        "component", ceil(col("cases") / batch_size).alias("batches")
    )
