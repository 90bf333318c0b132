"""NumPy helpers shared by executor-side code."""

import io
from collections.abc import Iterator

import numpy as np
import zstandard


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    return np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of equal values."""
    bounds = np.append(np.flatnonzero(is_run_start(values)), len(values))
    return bounds[:-1], bounds[1:]


def isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return a mask marking the values that occur in ``sorted_array``, which must be in ascending order."""
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def label_components(
    source: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([source, target]), return_inverse=True)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    return nodes, nodes[root]


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D arrays into one compressed blob, grouping bytes by significance to improve compression."""
    parts = []
    for array in arrays:
        byte_planes = (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        )
        parts += [
            array.dtype.char.encode(),
            array.nbytes.to_bytes(8),
            byte_planes.tobytes(),
        ]
    return zstandard.compress(b"".join(parts), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays packed by :func:`pack_arrays`."""
    stream = io.BytesIO(zstandard.decompress(packed))
    arrays = []
    while type_code := stream.read(1):
        dtype = np.dtype(type_code.decode())
        byte_planes = np.frombuffer(
            stream.read(int.from_bytes(stream.read(8))), np.uint8
        )
        arrays.append(byte_planes.reshape(dtype.itemsize, -1).T.flatten().view(dtype))
    return arrays
