"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task builds a suffix array over a shard of its training documents and binary-searches it for every
suffix of every benchmark item. Hits are extended to the longest exact match at their position. The
benchmark is broadcast in size-limited blocks, so the corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_sort,
    col,
    concat,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from spokeflow.frames import with_columns_evaluated_once
from spokeflow.llm.arrays import (
    bounded_slices,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from spokeflow.llm.suffix_array import SuffixArray
from spokeflow.llm.tasks import map_texts, text_bytes
from spokeflow.llm.words import ALPHANUMERIC_LOWERCASE_TABLE, TokenizedTexts
from spokeflow.scratch import discard, materialize

BLOCK_BYTES = 16 << 20
_SHARD_BYTES = 4 << 20
_HITS_PER_BATCH = 1 << 20
_END_OF_ITEM = -1
_MATCHES_TYPE = (
    "ARRAY<STRUCT<start: BIGINT, length: BIGINT, item_id: STRING, item_start: BIGINT>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find document spans matching ``window`` consecutive words of a benchmark item, or an entire shorter item.

    ``benchmark`` must have ``item_id`` and ``text``. Returns one row per document with ``doc_id``, ``n_words``, and:

    * ``matches``: each maximal match's ``start`` and ``length`` in words, ``item_id`` (string) and ``item_start``;
    * ``n_hit``: the number of words covered by any match; ``longest_match``: the maximum match length, or 0;
    * ``item_ids``: the sorted, distinct IDs of the matched items.

    Null and empty texts in either input have no words and never match. Each document row is evaluated
    independently. Benchmark rows are deduplicated, and a null ``item_id`` is treated as a regular ID.
    """
    matches_df = _with_matches(
        documents.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return matches_df.select(
        "row.doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        zeroifnull(array_max("matches.length")).alias("longest_match"),
        array_sort(array_distinct("matches.item_id")).alias("item_ids"),
        "matches",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, preserving all input columns."""
    return (
        _with_matches(documents, benchmark, window, BLOCK_BYTES)
        .filter(size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct with ``n_words`` and its sorted ``matches``.

    Each benchmark block after the first requires an additional materialized pass over the corpus.
    """
    if window < 1:
        raise ValueError("window must be positive")
    sc = documents.sparkSession.sparkContext
    result_schema = StructType.fromDDL(f"n_words BIGINT, matches {_MATCHES_TYPE}")
    df = documents.select(
        struct("*").alias("row"), array().cast(_MATCHES_TYPE).alias("matches")
    )
    checkpoints = []
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            df = materialize(df)
            discard(*checkpoints)
            checkpoints = [df]
        search = partial(
            _search_shard, sc.broadcast(_build_benchmark_suffixes(items, window))
        )
        searched_df = with_columns_evaluated_once(
            df, found=map_texts(search, "row.text", result_schema, _SHARD_BYTES)
        )
        df = searched_df.select(
            "row",
            "found.n_words",
            sort_array(concat("matches", "found.matches")).alias("matches"),
        )
    return df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield distinct benchmark items in blocks of at most ``block_bytes``.

    An oversized item gets its own block. At least one block is always yielded, even if it is empty.
    """
    block, buffered_bytes = [], 0
    for item in (
        benchmark.select(col("item_id").cast("string"), text_bytes())
        .distinct()
        .toLocalIterator()
    ):
        item_size = len(item["text"]) + len(item["item_id"] or "")
        if block and buffered_bytes + item_size > block_bytes:
            yield block
            block, buffered_bytes = [], 0
        block.append(item)
        buffered_bytes += item_size
    yield block


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), word_count.alias("words"))

    initial_value = struct(
        lit(0).cast("bigint").alias("end"), lit(0).cast("bigint").alias("words")
    )
    return aggregate(matches, initial_value, merge_match)["words"]


def _build_benchmark_suffixes(items: list[Row], window: int) -> dict:
    """Encode items as token IDs and list the query suffixes with their minimum match lengths (``least``)."""
    words = TokenizedTexts(
        [bytes(item["text"]) for item in items], ALPHANUMERIC_LOWERCASE_TABLE
    )
    encoded = words.to_arrow().dictionary_encode()
    suffix_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    item_indices = counts_to_segment_ids(suffix_counts)
    item_starts = concat_ranges(np.zeros_like(suffix_counts), suffix_counts)
    return {
        "vocabulary": encoded.dictionary,
        "item_ids": pa.array([item["item_id"] for item in items], pa.string()),
        "tokens": np.insert(
            encoded.indices.to_numpy() + 1, words.bounds[1:], _END_OF_ITEM
        ),
        "starts": words.bounds[item_indices] + item_indices + item_starts,
        "least": np.minimum(words.counts, window)[item_indices],
        "item": item_indices,
        "item_start": item_starts,
    }


def _search_shard(block: Broadcast, texts: list[bytes]) -> pa.Array:
    """Return each text's word count and matches. Out-of-vocabulary words map to the end-of-text sentinel."""
    benchmark = block.value
    words = TokenizedTexts(texts, ALPHANUMERIC_LOWERCASE_TABLE)
    token_ids = (
        pc.index_in(words.to_arrow(), benchmark["vocabulary"]).fill_null(-1).to_numpy()
        + 1
    )
    index = SuffixArray(np.insert(token_ids, words.bounds[1:], 0))
    match_batches = _find_maximal_matches(
        index, benchmark["tokens"], benchmark["starts"], benchmark["least"]
    )
    all_matches = np.hstack([np.zeros((3, 0), np.int64), *match_batches])
    positions, lengths, suffix_ids = all_matches[:, np.argsort(all_matches[0])]

    text_starts = words.bounds + np.arange(len(words.bounds))
    text_indices = np.searchsorted(text_starts, positions, "right") - 1
    fields = {
        "start": positions - text_starts[text_indices],
        "length": lengths,
        "item_id": benchmark["item_ids"].take(benchmark["item"][suffix_ids]),
        "item_start": benchmark["item_start"][suffix_ids],
    }
    per_text_counts = np.bincount(text_indices, minlength=len(texts))
    matches = pa.ListArray.from_arrays(
        counts_to_offsets(per_text_counts), pa.record_batch(fields).to_struct_array()
    )
    return pa.record_batch(
        {"n_words": words.counts, "matches": matches}
    ).to_struct_array()


def _find_maximal_matches(
    index: SuffixArray, tokens: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of positions, lengths and benchmark suffix IDs for matches that cannot be extended either way."""
    low, high = index.search(tokens, starts, min_lengths)
    hit_counts = high - low
    for batch in bounded_slices(hit_counts, _HITS_PER_BATCH):
        suffix_ids = batch.start + counts_to_segment_ids(hit_counts[batch])
        positions = index.order[concat_ranges(low[batch], hit_counts[batch])]
        is_left_maximal = tokens[starts[suffix_ids] - 1] != index.tokens[positions - 1]
        suffix_ids = suffix_ids[is_left_maximal]
        positions = positions[is_left_maximal]
        query_starts = starts[suffix_ids]
        lengths = min_lengths[suffix_ids]
        active = np.arange(len(suffix_ids))
        while active.size:
            offsets = lengths[active]
            active = active[
                tokens[query_starts[active] + offsets]
                == index.tokens[positions[active] + offsets]
            ]
            lengths[active] += 1
        yield np.stack([positions, lengths, suffix_ids])
