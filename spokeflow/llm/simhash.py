"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance are even closer in at least one of their segments. Each
segment is indexed in its own table, and each segment value probes a small Hamming ball (Norouzi, Punjani
and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). The search is exact.

Identical fingerprints share one table entry. Buckets are split into blocks of bounded size, candidate
blocks are compared within a task, and each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spokeflow.graph.components import connected_components
from spokeflow.hot_keys import salted_lookup_join, with_group_min_and_count
from spokeflow.llm.arrays import (
    bounded_slices,
    label_components,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from spokeflow.llm.tasks import Batches, map_batches, map_texts
from spokeflow.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts
from spokeflow.scratch import discard, materialize

_HASH_SEED = 42
_BLOCK_ROWS = 1024
_PAIRS_PER_BATCH = 1 << 20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "bigint")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_segments: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row; see :func:`group_fingerprints`."""
    fingerprints = materialize(
        documents.select(
            "doc_id", fingerprint(shingle_words=shingle_words).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, max_distance, num_segments)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_segments: int = 3,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the smallest id, with ties broken by smallest text hash.

    Rows that share an id are deduplicated by their own text. Rows with a null id are dropped.
    """
    tables = _SegmentTables(max_distance, num_segments)
    key_cols = ["doc_id", "text_hash"]
    rows = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    rows = rows.filter(col("doc_id").isNotNull())
    fingerprints = rows.withColumns(
        {
            "first": struct(*key_cols),
            "fingerprint": fingerprint("row.text", shingle_words),
        }
    )
    min_key = F.min("first").alias("first")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key)
    )
    representatives = (
        _with_groups(distinct_fingerprints, tables, _BLOCK_ROWS)
        .groupBy("group_id")
        .agg(min_key)
        .select("first.*")
    )
    # Drop duplicate rows before the shuffle. A semi join would be pushed below the window and receive all of them.
    numbered = rows.withColumn(
        "copy_no", row_number().over(Window.partitionBy(*key_cols).orderBy("doc_id"))
    )
    return (
        numbered.filter(col("copy_no") == 1)
        .join(representatives, key_cols)
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    num_segments: int = 3,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable via edges of Hamming distance <= ``max_distance``.

    ``num_segments`` affects only performance, which is best near ``64 / log2(distinct fingerprints)``. All rows
    are returned, and sharing an id does not create an edge. A row with a null id creates no edges; it gets
    its fingerprint's component if a row with an id has the same fingerprint, and null otherwise.
    """
    tables = _SegmentTables(max_distance, num_segments)
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    distinct_fingerprints = materialize(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    grouped = materialize(_with_groups(distinct_fingerprints, tables, block_rows))
    discard(distinct_fingerprints)
    with_component_ids = with_group_min_and_count(
        grouped, "group_id", "first_id", "component_id", "group_size"
    )
    component_lookup = with_component_ids.select("fingerprint", "component_id")
    return salted_lookup_join(
        fingerprints, component_lookup, "fingerprint", "doc_id", "left"
    ).select(*fingerprints.columns, "component_id")


class _SegmentTables:
    """Multi-index hash tables, one per segment. A key is the segment index followed by 32 bits for its value.

    Radii summing to ``max_distance + 1 - num_segments`` suffice: a pair outside all of them exceeds ``max_distance``.
    """

    def __init__(self, max_distance: int, num_segments: int):
        if not 2 <= num_segments <= 64:
            raise ValueError("segments must lie between 2 and 64")
        self.max_distance = max_distance
        bounds = [64 * index // num_segments for index in range(num_segments + 1)]
        self._fields = [(low, high - low) for low, high in zip(bounds, bounds[1:])][
            : max_distance + 1
        ]
        self._radii = [
            (max_distance - index) // num_segments for index in range(len(self._fields))
        ]

    def keys(self) -> Column:
        """Return an array with the key of ``fingerprint`` in each table."""
        values = (
            shiftrightunsigned("fingerprint", low).bitwiseAND((1 << bits) - 1)
            for low, bits in self._fields
        )
        return array(*(value + (index << 32) for index, value in enumerate(values)))

    def ball(self) -> Column:
        """Return the XOR masks that map ``key`` to each key within its table's Hamming radius."""
        masks_by_table = (
            [
                sum(1 << bit for bit in flips)
                for size in range(radius + 1)
                for flips in combinations(range(bits), size)
            ]
            for (_, bits), radius in zip(self._fields, self._radii)
        )
        return array(*(lit(np.array(masks)) for masks in masks_by_table))[
            shiftright("key", 32).cast("int")
        ]


def _with_groups(
    distinct_fingerprints: DataFrame, tables: _SegmentTables, block_rows: int
) -> DataFrame:
    """Add ``group_id``: the smallest fingerprint in each distinct ``fingerprint``'s connected component."""
    blocks = materialize(
        _split_buckets_into_blocks(
            distinct_fingerprints.select(
                "fingerprint", explode(tables.keys()).alias("key")
            ),
            block_rows,
        )
    )
    build_edges = partial(_build_spanning_links, tables.max_distance)
    components = connected_components(
        map_batches(
            _join_candidate_blocks(blocks, tables),
            build_edges,
            "source BIGINT, target BIGINT",
        )
    )
    discard(blocks)
    groups = components.select(col("node").alias("fingerprint"), "group_id")
    return distinct_fingerprints.join(groups, "fingerprint", "left").withColumn(
        "group_id", coalesce("group_id", "fingerprint")
    )


def _split_buckets_into_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """Split buckets into blocks of at most ``block_rows``. Range partitioning spreads a skewed bucket across tasks."""
    sorted_entries = entries.repartitionByRange(
        "key", "fingerprint"
    ).sortWithinPartitions("key", "fingerprint")
    numbered = sorted_entries.withColumn("serial", monotonically_increasing_id())
    return numbered.groupBy(
        "key", (col("serial") - col("serial") % block_rows).alias("block")
    ).agg(count("*").alias("size"), collect_list("fingerprint").alias("entries"))


def _join_candidate_blocks(blocks: DataFrame, tables: _SegmentTables) -> DataFrame:
    """Return the entries of each unique block pair with keys within the Hamming radius. Probes omit the entries."""
    with_masks = blocks.select(
        struct("key", "block").alias("one"),
        "size",
        explode(tables.ball()).alias("flips"),
    )
    probes = with_masks.withColumn(
        "key", col("one.key").bitwiseXOR(col("flips"))
    ).filter("key <= one.key")
    candidates = probes.join(
        blocks.select("key", struct("key", "block").alias("other")), "key"
    )
    pairs = candidates.filter("other < one OR (other = one AND size > 1)").select(
        "one", "other"
    )
    for side in ("one", "other"):
        entries = blocks.select(
            struct("key", "block").alias(side), col("entries").alias(f"{side}_entries")
        )
        pairs = pairs.join(entries, side).drop(side)
    return pairs


def _build_spanning_links(max_distance: int, matches: Batches) -> Iterator[dict]:
    """Verify full Hamming distances between candidate blocks and link each match to its component's minimum."""
    for batch in matches:
        left_entries = batch["one_entries"]
        right_entries = batch["other_entries"]
        left_fingerprints = left_entries.flatten().to_numpy()
        right_fingerprints = right_entries.flatten().to_numpy()
        match_ids = counts_to_segment_ids(left_entries.value_lengths().to_numpy())
        right_sizes = right_entries.value_lengths().to_numpy()
        candidate_starts = counts_to_offsets(right_sizes)[match_ids]
        candidate_counts = right_sizes[match_ids]
        for chunk in bounded_slices(candidate_counts, _PAIRS_PER_BATCH):
            left = chunk.start + counts_to_segment_ids(candidate_counts[chunk])
            right = concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
            is_near = (
                np.bitwise_count(
                    (left_fingerprints[left] ^ right_fingerprints[right]).view(
                        np.uint64
                    )
                )
                <= max_distance
            )
            nodes, roots = label_components(
                left_fingerprints[left[is_near]], right_fingerprints[right[is_near]]
            )
            yield {"source": nodes[nodes != roots], "target": roots[nodes != roots]}


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_ids = counts_to_segment_ids(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.joined(
        starts, np.minimum(starts + shingle_words, words.bounds[text_ids + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(shingles)
    )
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())
