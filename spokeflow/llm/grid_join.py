"""Find near-duplicate embeddings with an epsilon grid order similarity join.

Unit vectors with a cosine similarity of at least t lie within ``epsilon = sqrt(2 - 2t)`` of each other, even
after projection onto their leading principal axes. The projections are assigned to grid cells of that width
and sorted by cell. The sorted sequence is then self-joined by recursing over its intervals, pruning each
pair of intervals whose bounding boxes are more than epsilon apart (Böhm et al., "Epsilon grid order",
2001). Spark runs the recursion down to block level, and tasks continue it within each pair of blocks.
Neighbouring pairs are grouped into a square tile for one task, so a block is shuffled once per tile, not per pair.

The join is exact, but pruning depends on the data: vectors spread evenly over many dimensions fall into
the same cells, in which case nearly all pairs are compared using blocked matrix multiplication.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from spokeflow.graph.components import connected_components
from spokeflow.hot_keys import salted_lookup_join, with_group_min_and_count
from spokeflow.llm.arrays import label_components, pack_arrays, unpack
from spokeflow.llm.ranking import with_rank
from spokeflow.llm.tasks import sum_vectors
from spokeflow.scratch import discard, materialize, materialize_with_metrics
from spokeflow.session import task_count

# Principal axes are computed from at most this many leading vector components; any orthonormal axes give the same links.
_MAX_AXIS_COMPONENTS = 1024
_BRANCHING_FACTOR = 8
_LEAF_ROWS = 512
_ROUNDING_TOLERANCE = 1e-9
_TILE_BYTES = 64 << 20
_MAX_TILE_SIDE = 16
_BLOCKS_SCHEMA = "interval BIGINT, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>, packed BINARY"


def find_similarity_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    grid_dimensions: int = 16,
    block_rows: int = 4096,
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``, in double precision.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest
    ID in its connected component) and ``kept`` (whether it has that ID). Identical vectors always link and are compared once.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, nor are vectors
    of different dimensions. A row with a null ID is neither linked nor kept. Rows that share an ID are
    counted separately and linked only by vector similarity.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = materialize(_with_digests(embeddings))
    aggregations = (
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    deduplicated = (
        rows.filter(col("digest").isNotNull()).groupBy("digest").agg(*aggregations)
    )
    distinct_vectors, metrics = materialize_with_metrics(
        deduplicated, count=count("*"), length=F.max(F.size("vector"))
    )
    epsilon_squared = 2 - 2 * threshold + _ROUNDING_TOLERANCE
    axes = _compute_principal_axes(
        distinct_vectors,
        min(metrics["length"] or 1, _MAX_AXIS_COMPONENTS),
        grid_dimensions,
    )
    cells = arrow_udf(
        lambda vectors: _compute_grid_cells(axes, math.sqrt(epsilon_squared), vectors),
        "array<int>",
    )("vector")
    ranked_vectors = with_rank(
        distinct_vectors.withColumn("cell", cells), "cell", "digest"
    )

    blocked_vectors = ranked_vectors.withColumn(
        "interval", expr(f"rank div {block_rows}")
    ).drop("digest", "cell")
    blocks = materialize(
        blocked_vectors.groupBy("interval").applyInArrow(
            lambda table: _pack_block(axes, table), _BLOCKS_SCHEMA
        )
    )
    block_count = math.ceil(metrics["count"] / block_rows)
    block_bytes = 8 * block_rows * (metrics["length"] or 1)
    pairs = find_candidate_block_pairs(
        blocks.drop("packed"), block_count, epsilon_squared
    )
    tile_assignments = group_pairs_by_tile(
        pairs, choose_tile_size(block_count, block_bytes, task_count(rows.sparkSession))
    )
    tiles = tile_assignments.join(
        blocks.select("interval", "packed"), "interval"
    ).groupBy("tile_row", "tile_column")
    schema = "source BIGINT, target BIGINT, links BIGINT"
    edges = materialize(
        tiles.applyInArrow(
            lambda tile: _join_tile(axes, threshold, epsilon_squared, tile), schema
        )
    )
    discard(distinct_vectors, blocks)
    return _propagate_groups_to_rows(rows, ranked_vectors, edges)


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its ``digest``. The last two are null if the vector is invalid or the ID is null."""
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    rows = embeddings.select(
        "vec_id",
        when(is_valid & col("vec_id").isNotNull(), col("embedding")).alias("vector"),
    )
    return rows.withColumn("digest", unhex(sha2(col("vector").cast("string"), 256)))


def _compute_principal_axes(
    vectors: DataFrame, dimensions: int, axis_count: int
) -> np.ndarray:
    """Return the leading principal axes as matrix columns, computed from the moments of all normalized vectors."""

    def add_moments(moments: np.ndarray, batch: pa.RecordBatch) -> None:
        unit_vectors = _l2_normalize(_to_scaled_matrix(batch["vector"]))[:, :dimensions]
        augmented = np.zeros((len(unit_vectors), dimensions + 1))
        augmented[:, : unit_vectors.shape[1]], augmented[:, -1] = unit_vectors, 1
        moments += (augmented.T @ augmented).ravel()

    size = dimensions + 1
    moments = sum_vectors(
        vectors.select("vector"), add_moments, size * size, float
    ).reshape(size, size)
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :axis_count].copy()


def find_candidate_block_pairs(
    boxes: DataFrame, interval_count: int, epsilon_squared: float
) -> DataFrame:
    """Return the interval pairs ``one <= other`` with bounding boxes within epsilon, pruning recursively by parent boxes."""
    if interval_count <= 1:
        return boxes.select("interval", "interval").toDF("one", "other")

    def merge_corners(
        corner: str, merge_fn: Callable[[Column, Column], Column]
    ) -> Column:
        corners = collect_list(corner)
        merged = aggregate(
            corners, first(corner), lambda acc, x: zip_with(acc, x, merge_fn)
        )
        return merged.alias(corner)

    parents = boxes.groupBy(
        expr(f"`interval` div {_BRANCHING_FACTOR}").alias("interval")
    ).agg(
        merge_corners("low", lambda x, y: least(x, y)),
        merge_corners("high", lambda x, y: greatest(x, y)),
    )
    pairs = find_candidate_block_pairs(
        parents, math.ceil(interval_count / _BRANCHING_FACTOR), epsilon_squared
    )
    for side in ("one", "other"):
        children = sequence(
            col(side) * _BRANCHING_FACTOR, (col(side) + 1) * _BRANCHING_FACTOR - 1
        )
        pairs = pairs.withColumn(side, explode(children)).join(
            boxes.toDF(side, f"{side}_low", f"{side}_high"), side
        )
    squared_distance = aggregate(
        arrays_zip("one_low", "one_high", "other_low", "other_high"),
        lit(0.0),
        lambda acc, bounds: acc
        + greatest(
            bounds.one_low - bounds.other_high,
            bounds.other_low - bounds.one_high,
            lit(0.0),
        )
        ** 2,
    )
    return pairs.filter(
        (col("one") <= col("other")) & (squared_distance <= epsilon_squared)
    ).select("one", "other")


def choose_tile_size(block_count: int, block_bytes: int, tasks: int) -> int:
    """Return the largest tile side length, in blocks, that fits in memory and still allows one tile per task."""
    memory_limit = _TILE_BYTES // (2 * block_bytes)
    parallelism_limit = block_count // math.ceil(math.sqrt(2 * tasks))
    return max(1, min(memory_limit, parallelism_limit, _MAX_TILE_SIDE))


def group_pairs_by_tile(pairs: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per tile and required ``interval``, listing its ``partners`` with an equal or higher index."""
    left = struct(col("one").alias("interval"), col("other").alias("partner"))
    right = struct(
        col("other").alias("interval"), lit(None).cast("bigint").alias("partner")
    )
    tile_keys = expr(f"one div {tile_size}").alias("tile_row"), expr(
        f"other div {tile_size}"
    ).alias("tile_column")
    exploded = pairs.select(*tile_keys, inline(array(left, right)))
    return exploded.groupBy("tile_row", "tile_column", "interval").agg(
        collect_list("partner").alias("partners")
    )


def _propagate_groups_to_rows(
    rows: DataFrame, ranked_vectors: DataFrame, edges: DataFrame
) -> DataFrame:
    """Join the link counts and connected components of the distinct vectors back to the input rows."""
    components = connected_components(edges.filter(col("source") != col("target")))
    link_counts = edges.groupBy(col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = (
        ranked_vectors.withColumnRenamed("rank", "node")
        .join(link_counts, "node", "left")
        .join(components, "node", "left")
    )
    grouped = nodes.select(
        "digest",
        "first_id",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("group_id", "node").alias("group_id"),
    )
    with_component_ids = with_group_min_and_count(
        materialize(grouped), "group_id", "first_id", "component_id", "group_size"
    )
    per_vector = with_component_ids.select("digest", "n_links", "component_id")
    component_id = coalesce("component_id", "vec_id").cast("bigint")
    return salted_lookup_join(
        rows.drop("vector"), per_vector, "digest", "vec_id", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as zero-padded rows, each scaled by a power of two, which is exact and prevents overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(axes: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return _l2_normalize(matrix)[:, : len(axes)] @ axes[: matrix.shape[1]]


def _compute_grid_cells(
    axes: np.ndarray, epsilon: float, vectors: pa.Array
) -> pa.Array:
    cells = np.floor(_project(axes, _to_scaled_matrix(vectors)) / epsilon).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        np.arange(len(cells) + 1) * axes.shape[1], cells.ravel()
    )


def _pack_block(axes: np.ndarray, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("rank")
    vectors = rows["vector"].combine_chunks()
    matrix = _to_scaled_matrix(vectors)
    metadata = (rows[name].to_numpy() for name in ("rank", "copies"))
    points = _project(axes, matrix)
    packed = pack_arrays(*metadata, vectors.value_lengths().to_numpy(), matrix.ravel())
    bounding_box = {"low": [points.min(axis=0)], "high": [points.max(axis=0)]}
    return pa.table(
        {"interval": rows["interval"][:1], **bounding_box, "packed": [packed]}
    )


class _Block:
    """An executor-side block of the sorted vectors, with a running link count per vector in ``links``."""

    def __init__(self, axes: np.ndarray, packed: bytes):
        self.ranks, self.copies, self.lengths, values = unpack(packed)
        self.matrix = values.reshape(len(self.ranks), -1)
        self.norms = np.linalg.norm(self.matrix, axis=1)
        self.points = _project(axes, self.matrix)
        self.rough_units = _l2_normalize(self.matrix).astype(np.float32)
        self.links = np.zeros(len(self.ranks), np.int64)


def _iter_candidate_leaf_pairs(
    left: _Block,
    left_slice: slice,
    right: _Block,
    right_slice: slice,
    epsilon_squared: float,
) -> Iterator[tuple[slice, slice]]:
    """Bisect the longer interval until both are leaf-sized, pruning pairs with bounding boxes more than epsilon apart."""
    left_points = left.points[left_slice]
    right_points = right.points[right_slice]
    gap = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    ).clip(0)
    if (
        left.ranks[left_slice.start] >= right.ranks[right_slice.stop - 1]
        or gap @ gap > epsilon_squared
    ):
        return
    if max(len(left_points), len(right_points)) <= _LEAF_ROWS:
        yield left_slice, right_slice
        return
    longer = left_slice if len(left_points) >= len(right_points) else right_slice
    middle = (longer.start + longer.stop) // 2
    for half in (slice(longer.start, middle), slice(middle, longer.stop)):
        next_left, next_right = (
            (half, right_slice)
            if len(left_points) >= len(right_points)
            else (left_slice, half)
        )
        yield from _iter_candidate_leaf_pairs(
            left, next_left, right, next_right, epsilon_squared
        )


def _find_similar_pairs(
    left: _Block, left_slice: slice, right: _Block, right_slice: slice, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each similar pair of rows once, prefiltering in float32 with an error margin and verifying in float64."""
    width = min(left.matrix.shape[1], right.matrix.shape[1])
    margin = (width + 2) * np.finfo(np.float32).eps
    is_candidate = (
        left.rough_units[left_slice, :width] @ right.rough_units[right_slice, :width].T
        >= threshold - margin
    )
    rows = left_slice.start + np.flatnonzero(is_candidate.any(axis=1))
    columns = right_slice.start + np.flatnonzero(is_candidate.any(axis=0))
    dot_products = left.matrix[rows, :width] @ right.matrix[columns, :width].T
    similarities = dot_products / np.outer(left.norms[rows], right.norms[columns])
    is_comparable = (left.ranks[rows, None] < right.ranks[columns]) & (
        left.lengths[rows, None] == right.lengths[columns]
    )
    row_indices, column_indices = np.nonzero(
        (similarities >= threshold) & is_comparable
    )
    return rows[row_indices], columns[column_indices]


def _join_blocks(
    left: _Block, right: _Block, threshold: float, epsilon_squared: float
) -> np.ndarray:
    """Update both blocks' link counts and map each linked rank to the smallest rank in its local component."""
    forest = [np.zeros((2, 0), np.int64)]
    for left_slice, right_slice in _iter_candidate_leaf_pairs(
        left,
        slice(0, len(left.ranks)),
        right,
        slice(0, len(right.ranks)),
        epsilon_squared,
    ):
        left_indices, right_indices = _find_similar_pairs(
            left, left_slice, right, right_slice, threshold
        )
        np.add.at(left.links, left_indices, right.copies[right_indices])
        np.add.at(right.links, right_indices, left.copies[left_indices])
        forest.append(
            np.stack(
                label_components(left.ranks[left_indices], right.ranks[right_indices])
            )
        )
    return np.stack(label_components(*np.hstack(forest)))


def _join_tile(
    axes: np.ndarray, threshold: float, epsilon_squared: float, tile: pa.Table
) -> pa.Table:
    """Return each linked vector's link count within the tile and an edge to the smallest rank in its local component."""
    rows = tile.sort_by("interval").to_pylist()
    blocks = {row["interval"]: _Block(axes, row.pop("packed")) for row in rows}
    pairs = [
        (blocks[row["interval"]], blocks[partner])
        for row in rows
        for partner in row["partners"]
    ]
    nodes, roots = label_components(
        *np.hstack([_join_blocks(*pair, threshold, epsilon_squared) for pair in pairs])
    )
    ranks, link_counts = np.hstack(
        [(block.ranks, block.links) for block in blocks.values()]
    )
    return pa.table(
        {
            "source": nodes,
            "target": roots,
            "links": link_counts[np.searchsorted(ranks, nodes)],
        }
    )
