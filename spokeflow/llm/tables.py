"""Readers for the corpus tables in a data directory, and the train/holdout split of their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spokeflow.sources.tables import table_path

_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation, or null if the id is null."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
