"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.jobs.restore import restore_table
from spokeflow.operators.trip_files import inspect_exports
from spokeflow.operators.trips import clean_trips
from spokeflow.sources.csv_files import inspect_csv
from spokeflow.sources.keyed_table import KeyedTable, metrics_table
from spokeflow.sources.object_store import ObjectStore
from spokeflow.sources.tables import read_table, table_path


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the raw trips, keeping those with a valid departure."""
    return clean_trips(read_table(spark, data_dir, "raw_trips"))


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and inspect the listed files in the drop folder."""
    return inspect_exports(read_table(spark, data_dir, "trip_files"))


def open_object_store(spark: SparkSession, data_dir: str) -> ObjectStore:
    """Open the object store snapshot."""
    return ObjectStore(spark, table_path(data_dir, "bucket_objects"))


def load_metrics_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and inspect all files in the metrics zones."""
    return inspect_csv(open_object_store(spark, data_dir).metrics_zone())


def copy_keyed_table(spark: SparkSession, data_dir: str, path: str) -> KeyedTable:
    """Copy the keyed table to ``path`` and return the copy for a job to modify."""
    restore_table(spark, table_path(data_dir, "stored_metrics"), path)
    return metrics_table(spark, path)
