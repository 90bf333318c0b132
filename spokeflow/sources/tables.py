"""Batch and streaming I/O for Parquet tables with explicit schemas."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from spokeflow import schemas
from spokeflow.frames import create_empty_df
from spokeflow.paths import exists, escape_glob, qualify_path

TABLE_SCHEMAS = {
    "raw_trips": schemas.TRIPS_SCHEMA,
    "trip_files": schemas.PACKED_FOLDER_SCHEMA,
    "month_files": schemas.PACKED_MONTH_FILES_SCHEMA,
    "bucket_objects": schemas.PACKED_OBJECTS_SCHEMA,
    "handler_events": schemas.DELIVERIES_SCHEMA,
    "stored_metrics": schemas.ITEMS_SCHEMA,
    "item_puts": schemas.PUTS_SCHEMA,
    "daily_files": schemas.PACKED_FOLDER_SCHEMA,
}

FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream rows from a Parquet file, or from a folder as files are added to it."""
    # The file source requires an existing folder or a glob. A glob matching only this path also
    # works for a single file or a folder that does not exist yet.
    parent, _, name = escape_glob(qualify_path(spark, path)).rpartition("/")
    return create_file_stream_reader(spark, schema).parquet(f"{parent}/{{{name}}}")


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that accepts late files. By default, Spark ignores files over a week late."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d"
    )


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the schema's columns from a Parquet table, or return an empty DataFrame if it does not exist."""
    empty_df = create_empty_df(spark, schema)
    if not exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def replacing_partitions(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``df``."""
    writer = df.write.partitionBy(*partition_columns)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def append_batch(df: DataFrame, path: str, batch_id: int | str | None = None) -> None:
    """Write rows to a ``batch`` partition of a Parquet table, such as a quarantine table.

    Reusing a batch ID overwrites that partition, so retries are idempotent. If ``batch_id`` is
    omitted, a unique ID prefixed with the current UTC timestamp is generated.
    """
    if batch_id is None:
        batch_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    replacing_partitions(df.withColumn("batch", lit(str(batch_id))), "batch").parquet(
        path
    )
