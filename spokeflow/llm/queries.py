"""Predefined reports, each applying one operator to a full table in a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spokeflow.llm.de_bruijn import remove_repeated_passages
from spokeflow.llm.decontamination import find_contamination
from spokeflow.llm.grid_join import find_similarity_groups
from spokeflow.llm.importance import fit_importance, resample
from spokeflow.llm.mixing import MixPlan, plan_mix, compute_corpus_stats
from spokeflow.llm.secret_scan import BASE_DETECTORS, DETECTORS, scan_secrets
from spokeflow.llm.simhash import find_near_duplicate_groups
from spokeflow.llm.suffix_dedup import remove_repeated_bytes
from spokeflow.llm.tables import is_held_out, read_corpus_table, read_training_labels
from spokeflow.llm.toxicity import train_toxicity

# Weights for the standard mix, assigned cyclically to the sources in sorted order.
SOURCE_WEIGHTS = (1, 2, 3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity(documents, read_training_labels(spark, data_dir))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group, linking pairs within Hamming distance 4."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document result of deduplicating passages of 20 or more words, keeping the first occurrence."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document result of removing all occurrences of duplicate substrings of 400 or more bytes."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_spans = size("removed").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the standard mix, with its source's size and target."""
    mix = standard_mix(read_corpus_table(spark, data_dir, "documents"))
    joined = mix.selection().join(
        broadcast(mix.sources), get("sources", 0).eqNullSafe(col("source"))
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with the corpus's word count, weighted by ``SOURCE_WEIGHTS``, with at most three copies per document."""
    stats = compute_corpus_stats(documents)
    return plan_mix(stats, dict(zip(stats.source_sizes(), cycle(SOURCE_WEIGHTS))))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans: all full matches of the base detectors and live values from the others."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def to_span(finding: Column) -> Column:
        start = when(
            finding["kind"].isin(base_kinds), finding["match_start"]
        ).otherwise(finding["start"])
        rank = array_position(
            lit([detector.kind for detector in DETECTORS]), finding["kind"]
        )
        text = concat_ws(":", finding["kind"], start, finding["end"])
        return struct(start.alias("start"), rank.alias("rank"), text.alias("text"))

    def format_spans(findings: Column) -> Column:
        return array_join(sort_array(transform(findings, to_span))["text"], ",")

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    base_findings = F.filter(
        "findings", lambda finding: finding["kind"].isin(base_kinds)
    )
    reported_findings = F.filter(
        "findings",
        lambda finding: finding["kind"].isin(base_kinds)
        | (finding["verdict"] == "live"),
    )
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(reported_findings).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group, linking pairs with a cosine similarity of at least 0.95."""
    return find_similarity_groups(read_corpus_table(spark, data_dir, "embeddings"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, targeting text labelled high quality.

    The sampling fraction is the fraction of training labels that are high quality, or 1 if there are no labels.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    is_high_quality = col("quality") == 1
    fraction = labels.agg(coalesce(avg(is_high_quality.cast("int")), lit(1.0))).first()[
        0
    ]
    return resample(
        documents, fit_importance(documents, labels.filter(is_high_quality)), fraction
    )
