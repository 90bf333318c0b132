"""Deduplicate passages using the compacted De Bruijn graph of the corpus.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a
walk over these edges.

1. Edges that occur once are dropped, which leaves the *walks* over repeated edges.
2. A node is a *junction* unless all walks enter it by the same edge and leave it by the same edge.
3. Junctions are joined to the walks to split them into *unitigs*, the maximal nonbranching paths. A
   walk that enters a unitig traverses all of it, so a single join compacts a path of any length.
4. The words at each occurrence's source coordinates are read and compared. A unitig's first occurrence
   is also the first occurrence of each of its windows, so it is kept and the others are removed.

Graph hashes only determine where walks are split. A passage is removed only if its words match an earlier
occurrence, byte for byte within a shard and by SHA-256 across shards. Each step shuffles an edge, node
or unitig at most twice per shard, regardless of how often it occurs in that shard.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct

from spokeflow.llm.arrays import (
    isin_sorted,
    counts_to_segment_ids,
    pack_arrays,
    find_run_bounds,
    unpack,
)
from spokeflow.llm.shards import (
    SHARD_BYTES,
    SPANS_TYPE,
    VARIANT_BITS,
    Shards,
    find_repeats,
    find_uncovered_ranges,
    look_up_repeats,
    merge_document_spans,
    pack_texts,
    collect_by_shard,
    materialize_packed,
    materialize_shards,
    unpack_texts,
)
from spokeflow.llm.tasks import map_blocks
from spokeflow.llm.words import TokenizedTexts, ngram_hashes
from spokeflow.scratch import discard, freeing_shuffles, materialize

_BYTES_PER_WORD = 6
_BRANCHING_SENTINEL = 0
_MAX_ID = np.iinfo(np.int64).max
_UNITIGS_SCHEMA = "shard BIGINT, unitigs ARRAY<STRUCT<digest: BINARY, doc_id: BIGINT, start: BIGINT>>, occurrences BINARY"
_RESULT_SCHEMA = f"doc_id BIGINT, n_words BIGINT, n_removed BIGINT, removed {SPANS_TYPE}, text BINARY"


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also occurs earlier in the corpus.

    Occurrences are ordered by document ID, then start position. Words are split on ASCII whitespace and
    compared without normalization. For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed``
    word ranges (end exclusive) and ``text``, the remaining words joined by single spaces.

    Null and empty texts have no words, and texts shorter than a window keep all their words. Null IDs sort
    last. Rows that share an ID are ordered by start position only, so neither of two identical rows precedes the other.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    with freeing_shuffles(documents.sparkSession):
        corpus = materialize_shards(documents, shard_bytes)
        walks = materialize_packed(_find_repeated_walks(corpus, window))
        unitigs = materialize_packed(_build_unitigs(walks, window))
        duplicate_unitigs = materialize(_find_duplicate_unitigs(unitigs))
        discard(walks)
    annotated_shards = corpus.rows.join(unitigs.drop("unitigs"), "shard", "left").join(
        duplicate_unitigs, "shard", "left"
    )
    deduplicated = map_blocks(
        annotated_shards.drop("shard"), _remove_duplicate_spans, _RESULT_SCHEMA
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _find_repeated_walks(corpus: Shards, window: int) -> DataFrame:
    """Return the ``words`` and source ``coordinates`` of each shard's maximal walks over repeated edges."""
    repeats = find_repeats(
        corpus.rows.select("shard", "texts"),
        lambda texts: _extract_edges(TokenizedTexts(unpack_texts(texts)), window)[1],
        corpus.byte_count // _BYTES_PER_WORD,
    )
    schema = "shard BIGINT, words BINARY, coordinates BINARY"
    return map_blocks(
        corpus.rows.join(repeats, "shard"), partial(_trace_walks, window), schema
    )


def _build_unitigs(walks: DataFrame, window: int) -> DataFrame:
    """Return each shard's distinct ``unitigs``, with their first position in the shard, and all their ``occurrences``."""
    transitions = map_blocks(
        walks.drop("coordinates"),
        partial(_summarize_node_transitions, window),
        "shard BIGINT, node BIGINT, turn BIGINT",
    )
    min_transition, max_transition = (
        agg_fn("turn").over(Window.partitionBy("node")) for agg_fn in (F.min, F.max)
    )
    branching_nodes = transitions.withColumn(
        "branches",
        (min_transition != max_transition) | (min_transition == _BRANCHING_SENTINEL),
    ).filter("branches")
    junctions = collect_by_shard(
        branching_nodes.select("shard", col("node").alias("junctions")), "junctions"
    )
    return map_blocks(
        walks.join(junctions, "shard", "left"),
        partial(_compact_walks, window),
        _UNITIGS_SCHEMA,
    )


def _find_duplicate_unitigs(unitigs: DataFrame) -> DataFrame:
    """Return the indices of each shard's unitigs that occur earlier in another shard, without shuffling occurrences."""
    exploded = unitigs.select(
        "shard", posexplode("unitigs").alias("seen_earlier", "unitig")
    )
    candidates = exploded.select("shard", "seen_earlier", "unitig.*")
    position = struct("doc_id", "start")
    earliest = candidates.groupBy("digest").agg(F.min(position).alias("earliest"))
    return collect_by_shard(
        candidates.join(earliest, "digest").filter(position != col("earliest")),
        "seen_earlier",
    )


def _extract_edges(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash key of every edge."""
    starts = words.window_starts(window)
    return (
        starts,
        ngram_hashes(words.hashes(), window)[starts] >> VARIANT_BITS << VARIANT_BITS,
    )


def _trace_walks(
    window: int, shard: int, doc_ids: list, texts: bytes, repeats: list[bytes]
) -> Iterator[dict]:
    words = TokenizedTexts(unpack_texts(texts))
    edge_starts, keys = _extract_edges(words, window)
    edge_starts = edge_starts[look_up_repeats(keys, repeats)[0]]
    first_edge, end_edge = find_run_bounds(edge_starts - np.arange(len(edge_starts)))
    walk_starts = edge_starts[first_edge]
    walk_ends = edge_starts[end_edge - 1] + window
    doc_indices = np.searchsorted(words.bounds, walk_starts, "right") - 1
    sortable_ids = np.array(
        [_MAX_ID if doc_id is None else doc_id for doc_id in doc_ids], np.int64
    )
    yield {
        "shard": [shard],
        "words": [pack_texts(words.joined(walk_starts, walk_ends))],
        "coordinates": [
            pack_arrays(
                sortable_ids[doc_indices], words.bounds[doc_indices], walk_starts
            )
        ],
    }


def _extract_node_visits(
    walks: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word index, node hash and transition (hash of the previous and next words) of each node visit."""
    hashes = walks.hashes()
    starts = walks.window_starts(window - 1)
    prev_hashes = np.roll(hashes, 1)
    next_hashes = np.roll(hashes, 1 - window)
    prev_hashes[walks.bounds[:-1]] = next_hashes[walks.bounds[1:] - window + 1] = 0
    transitions = 3 * prev_hashes[starts] + next_hashes[starts]
    return (
        starts,
        ngram_hashes(hashes, window - 1)[starts].view(np.int64),
        transitions.view(np.int64),
    )


def _summarize_node_transitions(
    window: int, shard: int, words: bytes
) -> Iterator[dict]:
    """Emit one row per node in a shard with its transition hash, or the branching sentinel if it has several."""
    _, nodes, transitions = _extract_node_visits(
        TokenizedTexts(unpack_texts(words)), window
    )
    order = np.argsort(nodes)
    run_starts, _ = find_run_bounds(nodes[order])
    min_transition = np.minimum.reduceat(transitions[order], run_starts)
    max_transition = np.maximum.reduceat(transitions[order], run_starts)
    yield {
        "shard": np.full(len(run_starts), shard),
        "node": nodes[order[run_starts]],
        "turn": np.where(
            min_transition == max_transition, min_transition, _BRANCHING_SENTINEL
        ),
    }


def _compact_walks(
    window: int,
    shard: int,
    words: bytes,
    coordinates: bytes,
    junctions: list[int] | None,
) -> Iterator[dict]:
    """Split a shard's walks into unitigs at their junctions and group occurrences with identical text."""
    walks = TokenizedTexts(unpack_texts(words))
    visit_starts, nodes, _ = _extract_node_visits(walks, window)
    walk_ids = counts_to_segment_ids(walks.counts - window + 2)
    is_split = isin_sorted(nodes, np.sort(np.array(junctions or [], np.int64)))
    first_visit, end_visit = find_run_bounds(walk_ids)
    is_split[first_visit] = is_split[end_visit - 1] = True
    split_points, walk_ids = visit_starts[is_split], walk_ids[is_split]
    is_same_walk = walk_ids[:-1] == walk_ids[1:]
    starts, ends, walk_ids = (
        split_points[:-1][is_same_walk],
        split_points[1:][is_same_walk] + window - 1,
        walk_ids[1:][is_same_walk],
    )

    id_by_text = defaultdict(lambda: len(id_by_text))
    unitig_ids = np.array(
        [id_by_text[text] for text in walks.joined(starts, ends)], np.int64
    )
    doc_ids, doc_starts, walk_starts = (
        values[walk_ids] for values in unpack(coordinates)
    )
    spans = (
        np.column_stack([starts, ends])
        + (walk_starts - walks.bounds[walk_ids])[:, None]
    )
    starts_in_doc = spans[:, 0] - doc_starts
    order = np.lexsort([starts_in_doc, doc_ids, unitig_ids])
    earliest = order[find_run_bounds(unitig_ids[order])[0]]
    is_duplicate = (doc_ids != doc_ids[earliest][unitig_ids]) | (
        starts_in_doc != starts_in_doc[earliest][unitig_ids]
    )
    digests = (hashlib.sha256(text).digest() for text in id_by_text)
    yield {
        "shard": [shard],
        "unitigs": [
            list(
                zip(
                    digests,
                    doc_ids[earliest].tolist(),
                    starts_in_doc[earliest].tolist(),
                )
            )
        ],
        "occurrences": [pack_arrays(unitig_ids, is_duplicate, spans.ravel())],
    }


def _remove_duplicate_spans(
    doc_ids: list,
    texts: bytes,
    occurrences: bytes | None,
    seen_earlier: list[int] | None,
) -> Iterator[dict]:
    words = TokenizedTexts(unpack_texts(texts))
    duplicate_spans = np.zeros((0, 2), np.int64)
    if occurrences:
        unitig_ids, is_duplicate, spans = unpack(occurrences)
        duplicate_spans = spans.reshape(-1, 2)[
            is_duplicate | np.isin(unitig_ids, seen_earlier or [])
        ]
    removed_spans = merge_document_spans(duplicate_spans, words.bounds)
    deduplicated_texts = []
    for doc_spans, doc_start, word_count in zip(
        removed_spans, words.bounds.tolist(), words.counts.tolist()
    ):
        byte_offsets = words.starts[doc_start:]
        deduplicated_texts.append(
            b"".join(
                words.data[byte_offsets[start] : byte_offsets[end]]
                for start, end in find_uncovered_ranges(doc_spans, word_count)
            )[:-1]
        )
    n_removed = [
        sum(end - start for start, end in doc_spans) for doc_spans in removed_spans
    ]
    yield {
        "doc_id": doc_ids,
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": removed_spans,
        "text": deduplicated_texts,
    }
