"""Exact deduplication of long substrings using a distributed merge sort of suffixes.

Sorting one suffix per byte would shuffle hundreds of times the corpus size, so the suffix array is sparse.
Each window of ``length`` bytes selects a content-defined *anchor* (minimizer) among its first ``width``
positions. Equal windows therefore have anchors at equal offsets, and the suffixes there share a *core* of
``length - width + 1`` bytes. Consecutive windows with the same anchor form a *piece*: the suffix up to the
end of the last window, plus a *lead*, the left context back to the start of the first window.

1. Hashing identifies unique cores. Their suffixes cannot match and are not shuffled (Bingmann, Sanders and
   Schimek, "Communication-efficient string sorting", 2020).
2. Each shard sorts its remaining suffixes, range-partitions them by sampled splitters and emits front-coded runs.
3. A loser tree merges the runs of each range, producing the suffix order and longest common prefix (LCP) array.
4. Two windows are equal if both their suffixes and their leads match over enough bytes.

A hot core, one that occurs in very many distinct contexts, would skew its range. Its pieces are subdivided
into narrower ones with longer cores and sorted in an additional pass. Matches are verified on the raw
bytes, so the result is exact.
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, inline, xxhash64

from spokeflow.llm.arrays import counts_to_offsets, pack_arrays, find_run_bounds, unpack
from spokeflow.llm.shards import (
    SHARD_BYTES,
    SPANS_TYPE,
    VARIANT_BITS,
    find_repeats,
    find_uncovered_ranges,
    look_up_repeats,
    merge_document_spans,
    pack_texts,
    collect_by_shard,
    materialize_shards,
    materialize_with_sum,
    unpack_joined,
    unpack_texts,
)
from spokeflow.llm.string_merge import (
    FrontCodedRun,
    common_prefix,
    front_code,
    merge_runs,
)
from spokeflow.llm.tasks import map_blocks
from spokeflow.scratch import discard, freeing_shuffles, materialize

_MAX_WIDTH = 512
_NARROWING_FACTOR = 8
_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SAMPLE_STEP = 1024
_SAMPLES_PER_RANGE = 32
_MAX_RANGES = 1024
_PIECES_SCHEMA = (
    "shard BIGINT, pieces BINARY, piece_count BIGINT, samples ARRAY<BINARY>"
)
_RUN_FIELDS = "task: BIGINT, numbers: BINARY, tails: BINARY, leads: BINARY"
_RESULT_SCHEMA = f"doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, removed {SPANS_TYPE}, kept BINARY"


@dataclass(frozen=True)
class _Shape:
    """Window parameters for one pass: the window ``length`` and the ``width`` of the anchor search range."""

    length: int
    width: int

    @property
    def core(self) -> int:
        return self.length - self.width + 1

    def narrowed(self) -> "_Shape":
        return replace(self, width=max(self.width // _NARROWING_FACTOR, 1))


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    suffixes_per_merge: int = 200_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document; matches never span
    documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` byte ranges (end exclusive)
    and the ``kept`` bytes for each row. The ``kept`` bytes may end in the middle of a UTF-8 character.

    Null text is treated as empty. Ids are only passed through, so they may be null, and duplicate rows match each other.
    """
    if length < 1:
        raise ValueError("length must be positive")
    shape = _Shape(length, min(1 << max(length // 3, 1).bit_length() - 1, _MAX_WIDTH))
    with freeing_shuffles(documents.sparkSession):
        corpus = materialize_shards(documents, shard_bytes)
        texts = corpus.rows.select("shard", "texts")
        pieces, piece_count = materialize_with_sum(
            map_blocks(texts, partial(_build_anchored_pieces, shape), _PIECES_SCHEMA),
            "piece_count",
        )
        spans_by_pass = []
        while piece_count or not spans_by_pass:
            sorted_runs = _build_sorted_runs(
                texts, pieces, piece_count, shape, suffixes_per_merge
            )
            sorted_runs, deferred_count = materialize_with_sum(
                sorted_runs, "piece_count"
            )
            spans_by_pass.append(materialize(_find_repeated_spans(sorted_runs, shape)))
            discard(pieces)
            pieces, piece_count, shape = sorted_runs, deferred_count, shape.narrowed()
        discard(pieces)
    spans = collect_by_shard(reduce(DataFrame.union, spans_by_pass), "spans")
    return map_blocks(
        corpus.rows.join(spans, "shard", "left").drop("shard"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _build_sorted_runs(
    texts: DataFrame,
    pieces: DataFrame,
    piece_count: int,
    shape: _Shape,
    suffixes_per_merge: int,
) -> DataFrame:
    """Return each shard's ``runs``, their suffix positions (``places``) and the hot-core pieces for the next pass."""
    skew_threshold = (
        min(suffixes_per_merge // 10, 1 << VARIANT_BITS - 1)
        if shape.width > 1
        else math.inf
    )
    repeats = find_repeats(
        pieces.select("shard", "pieces"),
        lambda pieces: unpack(pieces)[0],
        piece_count,
        skew_threshold,
    )
    num_tasks = max(math.ceil(piece_count / suffixes_per_merge), 1)
    splitters = texts.sparkSession.sparkContext.broadcast(
        _sample_splitters(pieces, min(num_tasks, _MAX_RANGES))
    )
    sort = partial(_sort_shard, shape, splitters, math.ceil(num_tasks / _MAX_RANGES))
    inputs = texts.join(pieces.select("shard", "pieces"), "shard").join(
        repeats, "shard"
    )
    return map_blocks(
        inputs,
        sort,
        f"{_PIECES_SCHEMA}, places BINARY, runs ARRAY<STRUCT<{_RUN_FIELDS}>>",
    )


def _sample_splitters(pieces: DataFrame, num_ranges: int) -> list[bytes]:
    """Select cores from a bounded sample that partition the suffixes into roughly equal ranges."""
    samples = pieces.select("shard", explode("samples").alias("core"))
    sampled_rows = (
        samples.orderBy(xxhash64("shard", "core"))
        .limit(num_ranges * _SAMPLES_PER_RANGE)
        .collect()
    )
    cores = sorted(bytes(row["core"]) for row in sampled_rows)
    return [cores[len(cores) * index // num_ranges] for index in range(1, num_ranges)]


def _find_repeated_spans(sorted_runs: DataFrame, shape: _Shape) -> DataFrame:
    """Shuffle and merge the runs, and return the ``spans`` covered by each shard's matched windows."""
    runs = sorted_runs.select("shard", inline("runs"))
    extents = runs.groupBy("task").applyInArrow(
        lambda table: _merge_range(shape, table), "shard BIGINT, reaches BINARY"
    )
    shard_extents = sorted_runs.select("shard", "places").join(
        collect_by_shard(extents, "reaches"), "shard"
    )
    return map_blocks(shard_extents, _extents_to_spans, "shard BIGINT, spans BINARY")


def _build_anchored_pieces(shape: _Shape, shard: int, texts: bytes) -> Iterator[dict]:
    """Build a shard's pieces for the first pass."""
    data, bounds = unpack_joined(texts)
    anchors = _find_minimizers(data, shape)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        anchors[max(start, end - shape.length + 1) : end] = -1
    run_starts, end = find_run_bounds(anchors)
    pieces = np.stack([run_starts, anchors[run_starts], end - 1 + shape.length])
    yield _pack_pieces(shape, shard, data, pieces[:, anchors[run_starts] >= 0])


def _find_minimizers(data: bytes, shape: _Shape) -> np.ndarray:
    """Return each window's minimizer: the leftmost of its first ``width`` positions with the smallest n-gram hash."""
    ngrams = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    ngram_mask = np.uint64((1 << 8 * min(shape.core, 8)) - 1)
    anchors = np.empty(max(len(data) - shape.length + 1, 0), np.int32)
    for start in range(0, len(anchors), _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, len(anchors))
        hashes = (
            (ngrams[start : end + shape.width - 1] & ngram_mask) * _HASH_MULTIPLIER
            >> 48
        ).astype(np.uint32)
        window_min = hashes << 16 | np.arange(len(hashes), dtype=np.uint32)
        for level in range(shape.width.bit_length() - 1):
            window_min = np.minimum(
                window_min[: -(1 << level)], window_min[1 << level :]
            )
        anchors[start:end] = start + (window_min & 0xFFFF)
    return anchors


def _pack_pieces(shape: _Shape, shard: int, data: bytes, pieces: np.ndarray) -> dict:
    """Serialize pieces (starts, anchors, ends), keyed by core hash plus variant bits from the whole piece's hash."""
    start, anchor, end = pieces

    def hash_slices(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        strings = (data[a:b] for a, b in zip(starts.tolist(), ends.tolist()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(starts)
        )

    keys = (
        hash_slices(anchor, anchor + shape.core) << VARIANT_BITS
        | hash_slices(start, end) >> 64 - VARIANT_BITS
    )
    return {
        "shard": [shard],
        "pieces": [pack_arrays(keys, anchor - start, anchor, end - anchor)],
        "piece_count": [len(anchor)],
        "samples": [[data[pos : pos + shape.core] for pos in anchor[::_SAMPLE_STEP]]],
    }


def _subdivide_pieces(shape: _Shape, pieces: np.ndarray) -> np.ndarray:
    """Group each piece's windows by distance from its anchor, and assign each group a new anchor."""
    width = shape.narrowed().width
    start, anchor, end = pieces[:, :, None]
    anchor = anchor - np.arange(0, shape.width, width)
    start = np.maximum(start, anchor - width + 1)
    end = np.minimum(end, anchor + shape.length)
    return np.stack([start, anchor, end])[:, end - start >= shape.length]


def _sort_shard(
    shape: _Shape,
    splitters: Broadcast,
    parts: int,
    shard: int,
    texts: bytes,
    pieces: bytes,
    repeats: list[bytes],
) -> Iterator[dict]:
    """Sort a shard's distinct repeated pieces by suffix and front-code one run for each merge task.

    The number of broadcast splitters is capped, so in a very large corpus each range is hash-partitioned into ``parts``.
    """
    data, _ = unpack_joined(texts)
    keys, lead_lengths, anchors, suffix_lengths = unpack(pieces)
    is_repeated, is_hot = look_up_repeats(keys, repeats)
    piece_bounds = np.stack([anchors - lead_lengths, anchors, anchors + suffix_lengths])
    to_sort = piece_bounds[:, is_repeated & ~is_hot]

    piece_to_id = defaultdict(lambda: len(piece_to_id))
    piece_ids = np.array(
        [
            piece_to_id[data[anchor:end], data[start:anchor]]
            for start, anchor, end in to_sort.T.tolist()
        ],
        np.int32,
    )
    has_local_duplicate = np.bincount(piece_ids) > 1
    pieces_by_task = defaultdict(list)
    for (suffix, lead), piece_id in sorted(piece_to_id.items()):
        core = suffix[: shape.core]
        task = (
            bisect(splitters.value, core) * parts
            + xxhash.xxh3_64_intdigest(core) % parts
        )
        pieces_by_task[task].append((suffix, lead, piece_id))

    encoded_runs = []
    for task, task_pieces in pieces_by_task.items():
        suffixes, leads, run_piece_ids = zip(*task_pieces)
        run = front_code(suffixes)
        run_piece_ids = np.array(run_piece_ids, np.int32)
        run_metadata = pack_arrays(
            np.array(run.shared, np.int32),
            run_piece_ids,
            has_local_duplicate[run_piece_ids],
        )
        encoded_runs.append(
            (task, run_metadata, pack_texts(run.tails), pack_texts(leads))
        )
    next_pass = _pack_pieces(
        shape.narrowed(), shard, data, _subdivide_pieces(shape, piece_bounds[:, is_hot])
    )
    yield {
        **next_pass,
        "places": [pack_arrays(to_sort[1], piece_ids)],
        "runs": [encoded_runs],
    }


def _merge_range(shape: _Shape, runs: pa.Table) -> pa.Table:
    """Merge the runs of one range and return the match extents of each source shard's pieces."""
    run_lcps, piece_ids, has_local_duplicate = zip(
        *map(unpack, runs["numbers"].to_pylist())
    )
    tails = [unpack_texts(packed.as_py()) for packed in runs["tails"]]
    reversed_leads = [
        lead[::-1] for packed in runs["leads"] for lead in unpack_texts(packed.as_py())
    ]
    bounds = counts_to_offsets([len(run) for run in tails])
    merged = merge_runs(
        [
            FrontCodedRun(lengths.tolist(), run_tails)
            for lengths, run_tails in zip(run_lcps, tails)
        ]
    )
    run, position, suffix_lcps = np.fromiter(merged, (np.int64, 3), bounds[-1]).T
    order = bounds[run] + position

    left_extents, right_extents = np.zeros((2, len(order)), np.int32)
    left_extents[order], right_extents[order] = _compute_match_extents(
        shape, suffix_lcps, [reversed_leads[index] for index in order.tolist()]
    )
    suffix_lengths = np.concatenate(run_lcps) + [
        len(tail) for run_tails in tails for tail in run_tails
    ]
    left_extents = np.where(
        np.concatenate(has_local_duplicate),
        [len(lead) for lead in reversed_leads],
        left_extents,
    )
    right_extents = np.where(
        np.concatenate(has_local_duplicate), suffix_lengths, right_extents
    )
    packed_extents = [
        pack_arrays(ids, left_extents[a:b], right_extents[a:b])
        for ids, a, b in zip(piece_ids, bounds, bounds[1:])
    ]
    return pa.table(
        {"shard": runs["shard"], "reaches": pa.array(packed_extents, pa.binary())}
    )


def _compute_match_extents(
    shape: _Shape, suffix_lcps: np.ndarray, reversed_leads: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute how far matched windows extend left and right of the anchor, for pieces in suffix order.

    Two windows that start ``offset`` bytes before their anchors are equal if their pieces share an interval of
    the suffix order with LCP >= ``length - offset``, and an interval of the lead order with LCP >= ``offset``.
    """
    lead_order = sorted(range(len(suffix_lcps)), key=reversed_leads.__getitem__)
    sorted_leads = [reversed_leads[index] for index in lead_order]
    lead_lcps = np.array(list(map(common_prefix, [b"", *sorted_leads], sorted_leads)))
    lead_rank = np.argsort(lead_order)
    left_extents, right_extents = np.zeros((2, len(suffix_lcps)), np.int32)
    for offset in range(shape.width):
        window_keys = (
            np.cumsum(suffix_lcps < shape.length - offset) << 32
            | np.cumsum(lead_lcps < offset)[lead_rank]
        )
        order = np.argsort(window_keys, kind="stable")
        equal_pairs = np.flatnonzero(np.diff(window_keys[order]) == 0)
        matched = np.concatenate([order[equal_pairs], order[equal_pairs + 1]])
        left_extents[matched], right_extents[matched] = offset, np.maximum(
            right_extents[matched], shape.length - offset
        )
    return left_extents, right_extents


def _extents_to_spans(
    shard: int, places: bytes, reaches: list[bytes]
) -> Iterator[dict]:
    """Convert each distinct piece's match extents (``reaches``) to a span at every anchor where it occurs."""
    anchors, piece_ids = unpack(places)
    extent_piece_ids, left_extents, right_extents = (
        np.concatenate(parts) for parts in zip(*map(unpack, reaches))
    )
    indices = np.argsort(extent_piece_ids)[piece_ids]
    spans = np.column_stack(
        [anchors - left_extents[indices], anchors + right_extents[indices]]
    )[right_extents[indices] > 0]
    yield {"shard": [shard], "spans": [pack_arrays(spans.ravel())]}


def _remove_spans(
    doc_ids: list, texts: bytes, spans: list[bytes] | None
) -> Iterator[dict]:
    documents = unpack_texts(texts)
    n_bytes = np.array([len(text) for text in documents])
    span_bounds = np.concatenate(
        [np.zeros(0, np.int64), *(unpack(packed)[0] for packed in spans or [])]
    )
    removed_spans = merge_document_spans(
        span_bounds.reshape(-1, 2), counts_to_offsets(n_bytes)
    )
    deduplicated = [
        b"".join(text[a:b] for a, b in find_uncovered_ranges(doc_spans, len(text)))
        for text, doc_spans in zip(documents, removed_spans)
    ]
    n_removed = n_bytes - [len(text) for text in deduplicated]
    yield {
        "doc_id": doc_ids,
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed": removed_spans,
        "kept": deduplicated,
    }
