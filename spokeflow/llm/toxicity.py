"""Toxicity scoring with a linear classifier over character n-grams.

Each feature is the presence of a hashed n-gram, scaled by its naive Bayes log-count ratio. Regularised
logistic regression on these features favours the n-grams that naive Bayes finds informative while
correcting for correlation between them (Wang and Manning, "Baselines and bigrams", 2012).

Long texts contain many rare n-grams by chance. Each n-gram's contribution to the ratios is therefore weighted
by its density in the text, and a second feature measures its sparsity. Sparse occurrences are discounted
only to the extent that the labels show them to be non-toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size

from spokeflow.llm.arrays import counts_to_offsets, counts_to_segment_ids
from spokeflow.llm.logistic import fit_logistic, sigmoid
from spokeflow.llm.ranking import RANDOM_KEY_BITS, seeded_random_key
from spokeflow.llm.tasks import map_texts, sum_vectors, text_bytes, iter_text_chunks
from spokeflow.llm.words import ALPHANUMERIC_LOWERCASE_TABLE
from spokeflow.scratch import discard, materialize, materialize_with_metrics

NGRAM_LENGTHS = range(3, 8)
_HASH_BITS = 22
_NUM_BUCKETS = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PRIOR_COUNT = 2.0
# Critical value of the G-test at p = 0.05.
_SIGNIFICANCE_THRESHOLD = 3.84
# Density saturates at one occurrence per this many bytes. It is quantized to integers so sums are order-independent.
_PASSAGE_BYTES = 300
_DENSITY_STEPS = 256
# Hashing uses about 100 bytes of memory per byte of text, so chunks are smaller than the default.
_TEXT_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hash buckets in ascending order, with two rows of log-odds weights: presence and sparsity."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str = "text") -> Column:
        """Return the probability that a whole text is toxic. Null or empty text is scored from the bias alone."""
        return map_texts(
            partial(_predict_probabilities, self.buckets, self.weights, self.bias),
            text,
            "double",
            _TEXT_CHUNK_BYTES,
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_features: int = 1 << 15,
    max_entries: int = 5_000_000,
    regularisation: float = 3.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training uses a seeded sample of at most ``max_examples`` labels, which is broadcast to avoid shuffling
    the texts. The ``max_features`` most significant n-grams become features. If the feature matrix has more
    than ``max_entries`` nonzero entries, the examples are downsampled to about that size for the regression.

    Null labels and ids are ignored, an id with conflicting labels is treated as toxic, and duplicate documents
    are each counted. With no training examples, the model classifies nothing as toxic.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter(col("toxic").isin(0, 1))
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sample = materialize(
        deduplicated_labels.orderBy(seeded_random_key(seed, "doc_id"), "doc_id").limit(
            max_examples
        )
    )
    examples = documents.select("doc_id", text_bytes()).join(
        broadcast(sample), "doc_id"
    )

    clean_counts, toxic_counts = (
        sum_vectors(
            examples, _accumulate_densities, 2 * _NUM_BUCKETS, np.int64
        ).reshape(2, -1)
        / _DENSITY_STEPS
    )
    buckets, ratios = log_count_ratios(toxic_counts, clean_counts, max_features)
    features = map_texts(
        partial(_extract_features, buckets), "text", "array<int>", _TEXT_CHUNK_BYTES
    ).alias("features")
    rows, metrics = materialize_with_metrics(
        examples.select("doc_id", "toxic", features), entries=F.sum(size("features"))
    )
    sample_fraction = max_entries / (metrics["entries"] or 1)
    table = (
        rows.filter(
            seeded_random_key(seed + 1, "doc_id") < sample_fraction * 2**RANDOM_KEY_BITS
        )
        .toArrow()
        .sort_by("doc_id")
    )
    discard(sample, rows)

    feature_lists = table["features"].combine_chunks()
    example_ids = counts_to_segment_ids(feature_lists.value_lengths().to_numpy())
    entries = feature_lists.flatten().to_numpy()
    feature_ids, density = np.divmod(entries, _DENSITY_STEPS + 1)
    feature_values = (1.0, _density_to_sparsity(density))
    weights, bias = fit_logistic(
        example_ids,
        feature_ids,
        ratios,
        table["toxic"].to_numpy(),
        regularisation,
        feature_values,
    )
    return ToxicityModel(
        buckets, weights.reshape(len(feature_values), len(buckets)) * ratios, bias
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns. Requires no shuffle."""
    return documents.filter(model.score() < threshold)


def log_count_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose counts differ most significantly between classes, and their smoothed log-count ratios."""
    if not (toxic_counts.any() and clean_counts.any()):
        return np.zeros(0, np.int64), np.zeros(0)
    observed = np.flatnonzero(toxic_counts + clean_counts)
    total_counts = toxic_counts[observed] + clean_counts[observed]
    toxic_fraction = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    g_statistic = np.zeros(len(observed))
    log_rates = []
    for counts, class_fraction in (
        (toxic_counts[observed], toxic_fraction),
        (clean_counts[observed], 1 - toxic_fraction),
    ):
        g_statistic += (
            2
            * counts
            * np.log(np.where(counts > 0, counts, 1) / (total_counts * class_fraction))
        )
        log_rates.append(np.log(counts / class_fraction + _PRIOR_COUNT))
    significant = np.flatnonzero(g_statistic > _SIGNIFICANCE_THRESHOLD)
    selected = np.sort(
        significant[np.argsort(-g_statistic[significant], kind="stable")[:max_features]]
    )
    return observed[selected], log_rates[0][selected] - log_rates[1][selected]


def _hash_ngrams(
    texts: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length, yield every n-gram's text index, hash bucket and whether it lies within one word.

    The spaces around a word count as part of it, so n-grams can capture word boundaries.
    """
    padded = [
        f" {text.translate(ALPHANUMERIC_LOWERCASE_TABLE).decode(errors='replace').lower()} "
        for text in texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_ids = counts_to_segment_ids([len(text) for text in padded])
    hashes = code_points * _HASH_MULTIPLIER
    in_word = np.ones(len(code_points), bool)
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes, in_word = hashes[:-1], in_word[:-1]
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length > 2:
            in_word = in_word & (code_points[length - 2 : -1] != ord(" "))
        if length in NGRAM_LENGTHS:
            yield text_ids[: len(hashes)], hashes >> (32 - _HASH_BITS), in_word


def _compute_densities(
    texts: list[bytes], selected_buckets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (text index, n-gram bucket) pair and its density, limited to ``selected_buckets`` if given."""
    is_selected = np.zeros(_NUM_BUCKETS, bool)
    pairs = []
    if selected_buckets is not None:
        is_selected[selected_buckets] = True
    for text_ids, bucket, in_word in _hash_ngrams(texts):
        positions = np.flatnonzero(
            in_word if selected_buckets is None else in_word & is_selected.take(bucket)
        )
        pairs.append(text_ids[positions] << _HASH_BITS | bucket[positions])
    distinct_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    text_ids = distinct_pairs >> _HASH_BITS
    steps_per_occurrence = (
        _DENSITY_STEPS * _PASSAGE_BYTES / np.maximum([len(text) for text in texts], 1)
    )
    density = np.minimum(
        np.ceil(counts * steps_per_occurrence[text_ids]), _DENSITY_STEPS
    ).astype(np.int64)
    return text_ids, distinct_pairs & (_NUM_BUCKETS - 1), density


def _density_to_sparsity(density: np.ndarray) -> np.ndarray:
    return 1 - np.sqrt(density / _DENSITY_STEPS)


def _accumulate_densities(totals: np.ndarray, examples: pa.RecordBatch) -> None:
    for rows, texts in iter_text_chunks(examples["text"], _TEXT_CHUNK_BYTES):
        text_ids, bucket, density = _compute_densities(texts)
        np.add.at(
            totals,
            examples["toxic"][rows].to_numpy()[text_ids] * _NUM_BUCKETS + bucket,
            density,
        )


def _extract_features(buckets: np.ndarray, texts: list[bytes]) -> pa.Array:
    """Return each text's features, with each feature index and its density packed into one integer."""
    text_ids, bucket, density = _compute_densities(texts, buckets)
    entries = (
        np.searchsorted(buckets, bucket) * (_DENSITY_STEPS + 1) + density
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(text_ids, minlength=len(texts))), entries
    )


def _predict_probabilities(
    buckets: np.ndarray, weights: np.ndarray, bias: float, texts: list[bytes]
) -> pa.Array:
    text_ids, bucket, density = _compute_densities(texts, buckets)
    presence_weights, sparsity_weights = weights[:, np.searchsorted(buckets, bucket)]
    return pa.array(
        sigmoid(
            bias
            + np.bincount(
                text_ids,
                presence_weights + sparsity_weights * _density_to_sparsity(density),
                len(texts),
            )
        )
    )
