"""Quality-based data selection using importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on the target text and
one on the raw corpus. A document's importance weight is the ratio of its probabilities under them.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement,
in proportion to their weights (Xie et al., "Data selection for language models via importance
resampling", 2023).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, log, zeroifnull

from spokeflow.llm.arrays import counts_to_segment_ids
from spokeflow.llm.ranking import RANDOM_KEY_BITS, seeded_random_key, with_rank
from spokeflow.llm.tasks import map_texts, sum_vectors, text_bytes, iter_text_chunks
from spokeflow.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts, ngram_hashes
from spokeflow.scratch import discard, materialize_with_count


@dataclass(frozen=True)
class ImportanceModel:
    """N-gram counts per hash bucket for the raw corpus and the target text."""

    raw_counts: np.ndarray
    target_counts: np.ndarray

    def log_ratios(self) -> np.ndarray:
        """Return the log ratio of target to raw probability for each bucket.

        The target model is smoothed towards the raw model, so buckets with too little target data are
        neutral. If there is no target text, every bucket is neutral.
        """
        buckets = len(self.raw_counts)
        raw_probs = (self.raw_counts + 1) / (self.raw_counts.sum() + buckets)
        target_probs = (self.target_counts + buckets * raw_probs) / (
            self.target_counts.sum() + buckets
        )
        return np.log(target_probs / raw_probs)

    def log_weight(self, text_column: str = "text") -> Column:
        """Return the log importance weight of each text, or 0 if it is null or empty."""
        return map_texts(
            partial(_compute_log_weights, self.log_ratios()), text_column, "double"
        )


def fit_importance(
    documents: DataFrame,
    target_ids: DataFrame,
    buckets: int = 10_000,
    max_targets: int = 100_000,
    seed: int = 0,
) -> ImportanceModel:
    """Fit the raw model on all documents and the target model on ``target_ids`` in a single scan.

    The target model is fitted on a seeded sample of at most ``max_targets`` distinct non-null ``doc_id``
    values, which is broadcast to avoid shuffling text. Duplicate documents are counted once per occurrence.
    """
    distinct_ids = target_ids.select("doc_id").dropna().distinct()
    sampled_ids = (
        distinct_ids.orderBy(seeded_random_key(seed, "doc_id"), "doc_id")
        .limit(max_targets)
        .withColumn("is_target", lit(1))
    )
    joined = documents.select("doc_id", text_bytes()).join(
        broadcast(sampled_ids), "doc_id", "left"
    )
    labelled = joined.select("text", zeroifnull("is_target").alias("is_target"))
    non_target_counts, target_counts = sum_vectors(
        labelled, _count_ngrams, 2 * buckets, np.int64
    ).reshape(2, -1)
    return ImportanceModel(non_target_counts + target_counts, target_counts)


def resample(
    documents: DataFrame, model: ImportanceModel, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of the documents by importance weight, rounding to a whole number of rows.

    Returns each row's ``doc_id``, ``log_weight``, ``score`` (log weight plus Gumbel noise), zero-based ``rank``
    and ``kept`` flag. The noise depends only on the seed and id, so results are reproducible. Duplicate rows and
    rows with a null id are ranked like any others. Ties are broken by id.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must lie between 0 and 1")
    uniform = (
        seeded_random_key(seed, lit("gumbel"), "doc_id") + 0.5
    ) / 2**RANDOM_KEY_BITS
    weighted, row_count = materialize_with_count(
        documents.select("doc_id", model.log_weight().alias("log_weight"))
    )
    scored = weighted.withColumn("score", col("log_weight") - log(-log(uniform)))
    ranked = with_rank(scored, desc("score"), "doc_id")
    discard(weighted)
    return ranked.withColumn("kept", col("rank") < round(fraction * row_count))


def _hash_ngrams(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of every unigram and bigram of lowercased words and punctuation runs."""
    tokens = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE, split_symbols=True)
    unigrams = tokens.hashes()
    text_ids = counts_to_segment_ids(tokens.counts)
    bigram_starts = tokens.window_starts(2)
    hashes = np.concatenate([unigrams, ngram_hashes(unigrams, 2)[bigram_starts]])
    return np.concatenate([text_ids, text_ids[bigram_starts]]), (
        (hashes >> 32) * buckets >> 32
    ).view(np.int64)


def _count_ngrams(counts: np.ndarray, documents: pa.RecordBatch) -> None:
    buckets = len(counts) // 2
    for rows, texts in iter_text_chunks(documents["text"]):
        text_ids, bucket_ids = _hash_ngrams(texts, buckets)
        is_target = documents["is_target"][rows].to_numpy()
        counts += np.bincount(
            is_target[text_ids] * buckets + bucket_ids, minlength=len(counts)
        )


def _compute_log_weights(log_ratios: np.ndarray, texts: list[bytes]) -> pa.Array:
    text_ids, bucket_ids = _hash_ngrams(texts, len(log_ratios))
    return pa.array(
        np.bincount(text_ids, log_ratios[bucket_ids], len(texts)), pa.float64()
    )
