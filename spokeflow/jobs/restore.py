"""Restore tables and object stores from snapshots, for migration from another system or recovery from data loss."""

from pyspark.sql import SparkSession

from spokeflow import schemas
from spokeflow.scratch import scratch_scope
from spokeflow.sources.keyed_table import metrics_table
from spokeflow.sources.object_store import ObjectStore


def restore_table(spark: SparkSession, snapshot: str, table: str) -> int:
    """Upsert the items of a plain Parquet table into a keyed table; return the number of items."""
    return metrics_table(spark, table).upsert(
        spark.read.schema(schemas.ITEMS_SCHEMA).parquet(snapshot)
    )


def restore_store(spark: SparkSession, snapshot: str, store_root: str) -> None:
    """Copy all objects of a packed snapshot, or of another store, into a store.

    The copies count as modified now.
    """
    with scratch_scope(spark):
        ObjectStore(spark, store_root).put(ObjectStore(spark, snapshot).objects())
