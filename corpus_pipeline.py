"""Build a training mix: filter toxic documents, deduplicate, decontaminate, redact secrets and mix sources.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <data directory> <output directory>

Each stage takes the Spark session, the output of the previous stage, and the data directory containing
the labels and the benchmark. All input columns are preserved, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spokeflow.llm.decontamination import drop_contaminated
from spokeflow.llm.queries import standard_mix
from spokeflow.llm.secret_scan import redact_secrets
from spokeflow.llm.simhash import drop_near_duplicates
from spokeflow.llm.tables import read_corpus_table, read_training_labels
from spokeflow.llm.toxicity import drop_toxic, train_toxicity
from spokeflow.scratch import discard, materialize
from spokeflow.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled subset. Null text is treated as empty."""
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each SimHash cluster.

    Texts with no words form a single cluster. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials unless they occur in many sources. All rows and null values are preserved."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix, numbering copies with ``copy_no``. Null counts as its own source."""
    return standard_mix(docs).apply(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        discard(*checkpoints)
        checkpoints = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)
