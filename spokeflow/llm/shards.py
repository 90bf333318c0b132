"""Sharded corpus storage for operators that process every word or byte position.

One row per position would be many times the size of the corpus. Instead, a shard packs a few
megabytes of whole documents into one row, and data shuffled between shards is packed too. Positions
are offsets within a shard, so they distinguish rows even when ids are duplicated or null.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, zeroifnull

from spokeflow.llm.arrays import (
    isin_sorted,
    counts_to_offsets,
    pack_arrays,
    find_run_bounds,
    is_run_start,
    unpack,
)
from spokeflow.llm.tasks import (
    Batches,
    map_batches,
    map_blocks,
    text_bytes,
    iter_text_chunks,
)
from spokeflow.scratch import materialize, observe

SHARD_BYTES = 4 << 20
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
VARIANT_BITS = 16
_KEYS_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 16
# Packed rows are large and already compressed. By default, Parquet would buffer 100 of them and recompress them.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Shards:
    """A DataFrame of ``shard``, ``doc_ids`` and packed ``texts``, with the total text size in bytes."""

    rows: DataFrame
    byte_count: int


def materialize_shards(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
    """Pack documents into shards without a shuffle. A document larger than ``shard_bytes`` gets its own shard."""
    schema = "shard BIGINT, doc_ids ARRAY<BIGINT>, texts BINARY, byte_count BIGINT"
    packed = map_batches(
        documents.select("doc_id", text_bytes()),
        partial(_pack_shards, shard_bytes),
        schema,
    )
    shards_df, byte_count = materialize_with_sum(packed, "byte_count")
    return Shards(shards_df.drop("byte_count"), byte_count)


def materialize_packed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame using write options tuned for large packed rows."""
    return materialize(df, **_PACKED_WRITE_OPTIONS)


def materialize_with_sum(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Materialize packed rows and sum ``column`` in the same pass."""
    observed_df, observation = observe(df, total=zeroifnull(F.sum(column)))
    return materialize_packed(observed_df), observation.get["total"]


def pack_texts(texts: Sequence[bytes]) -> bytes:
    """Serialize byte strings into a single compressed value."""
    return pack_arrays(
        np.array([len(text) for text in texts], np.uint32),
        np.frombuffer(b"".join(texts), np.uint8),
    )


def unpack_joined(packed: bytes) -> tuple[bytes, np.ndarray]:
    """Deserialize :func:`pack_texts` output into the concatenated strings and their boundary offsets."""
    lengths, data = unpack(packed)
    return data.tobytes(), counts_to_offsets(lengths)


def unpack_texts(packed: bytes) -> list[bytes]:
    """Deserialize :func:`pack_texts` output into the original strings."""
    data, offsets = unpack_joined(packed)
    return [data[start:end] for start, end in pairwise(offsets.tolist())]


def collect_by_shard(df: DataFrame, column: str) -> DataFrame:
    """Collect ``column`` into one list per ``shard``. The list's size must be bounded by the shard size."""
    return (
        df.repartition("shard").groupBy("shard").agg(collect_list(column).alias(column))
    )


def find_repeats(
    shards_df: DataFrame,
    keys_of: Callable[..., np.ndarray],
    estimated_key_count: int,
    max_variants: float = math.inf,
) -> DataFrame:
    """Find the 64-bit keys of each ``shard`` that are duplicated anywhere, as ``repeats`` for :func:`look_up_repeats`.

    ``keys_of`` is called with the other columns of a shard's row, and ``estimated_key_count`` covers all shards.
    Keys that differ only in their low ``VARIANT_BITS`` bits are treated as variants of the same key, which is
    flagged as high-cardinality if it has more than ``max_variants`` of them. A shard emits each variant at most
    twice, however often it occurs. Shards without duplicates are omitted from the result.
    """
    buckets = max(_MIN_BUCKETS, math.ceil(estimated_key_count / _KEYS_PER_BUCKET))
    bucketed_keys = map_blocks(
        shards_df,
        partial(_bucket_shard_keys, keys_of, buckets),
        "bucket BIGINT, shard BIGINT, keys BINARY",
    )
    repeats = bucketed_keys.groupBy("bucket").applyInArrow(
        lambda table: _find_bucket_repeats(table, max_variants),
        "shard BIGINT, repeats BINARY",
    )
    return collect_by_shard(repeats, "repeats")


def look_up_repeats(
    keys: np.ndarray, repeats: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for which of a shard's keys are duplicated and which exceed the variant limit."""
    duplicate_prefixes, high_cardinality_prefixes = (
        np.sort(np.concatenate(parts)) for parts in zip(*map(unpack, repeats))
    )
    return isin_sorted(keys >> VARIANT_BITS, duplicate_prefixes), isin_sorted(
        keys >> VARIANT_BITS, high_cardinality_prefixes
    )


def merge_document_spans(
    spans: np.ndarray, doc_offsets: np.ndarray
) -> list[list[tuple[int, int]]]:
    """Merge overlapping or adjacent (start, end) spans per document, converting shard offsets to document offsets."""
    starts, ends = spans[np.argsort(spans[:, 0])].T
    running_max_end = np.maximum.accumulate(ends)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    is_new_run = is_run_start(doc_indices)
    is_new_run[1:] |= starts[1:] > running_max_end[:-1]
    run_starts, run_ends = find_run_bounds(np.cumsum(is_new_run))
    doc_starts = doc_offsets[doc_indices[run_starts]]
    merged = [[] for _ in doc_offsets[1:]]
    for doc_index, *span in np.column_stack(
        [
            doc_indices[run_starts],
            starts[run_starts] - doc_starts,
            running_max_end[run_ends - 1] - doc_starts,
        ]
    ).tolist():
        merged[doc_index].append(tuple(span))
    return merged


def find_uncovered_ranges(
    spans: list[tuple[int, int]], length: int
) -> list[tuple[int, int]]:
    """Return the non-empty ranges of a document not covered by ``spans``, which must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), length]
    return [
        (start, end)
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    ]


def _pack_shards(shard_bytes: int, documents: Batches) -> Iterator[dict]:
    shard_ids = count(TaskContext.get().partitionId() << 32)
    for batch in documents:
        for rows, texts in iter_text_chunks(batch["text"], shard_bytes):
            yield {
                "shard": [next(shard_ids)],
                "doc_ids": [batch["doc_id"][rows].to_pylist()],
                "texts": [pack_texts(texts)],
                "byte_count": [sum(map(len, texts))],
            }


def _bucket_shard_keys(
    keys_of: Callable[..., np.ndarray], buckets: int, shard: int, **columns
) -> Iterator[dict]:
    keys = np.sort(keys_of(**columns))
    keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
    bucket_ids = (keys >> 32) * buckets >> 32
    starts, ends = find_run_bounds(bucket_ids)
    packed_deltas = [
        pack_arrays(np.diff(keys[start:end], prepend=np.uint64(0)))
        for start, end in zip(starts, ends)
    ]
    yield {
        "bucket": bucket_ids[starts],
        "shard": [shard] * len(packed_deltas),
        "keys": packed_deltas,
    }


def _find_bucket_repeats(bucket_table: pa.Table, max_variants: float) -> pa.Table:
    keys_by_shard = [
        np.cumsum(unpack(packed_deltas.as_py())[0])
        for packed_deltas in bucket_table["keys"]
    ]
    keys = np.sort(np.concatenate(keys_by_shard))
    prefixes = keys >> VARIANT_BITS
    duplicate_indices = np.flatnonzero(~is_run_start(prefixes))
    run_starts, _ = find_run_bounds(prefixes[duplicate_indices])
    variant_counts = 1 + np.add.reduceat(
        keys[duplicate_indices] != keys[duplicate_indices - 1], run_starts
    )
    duplicate_prefixes = prefixes[duplicate_indices[run_starts]]
    high_cardinality_prefixes = duplicate_prefixes[variant_counts > max_variants]
    repeats_by_shard = {}
    for shard, shard_keys in zip(bucket_table["shard"].to_pylist(), keys_by_shard):
        shard_keys = shard_keys >> VARIANT_BITS
        if (
            shard_keys := shard_keys[
                is_run_start(shard_keys) & isin_sorted(shard_keys, duplicate_prefixes)
            ]
        ).size:
            repeats_by_shard[shard] = pack_arrays(
                shard_keys,
                shard_keys[isin_sorted(shard_keys, high_cardinality_prefixes)],
            )
    return pa.table(
        {
            "shard": pa.array(repeats_by_shard, pa.int64()),
            "repeats": pa.array(repeats_by_shard.values(), pa.binary()),
        }
    )
