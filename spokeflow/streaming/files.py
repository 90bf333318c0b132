"""Streaming ingestion of new CSV files. Each file is processed once; later modifications are not detected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.functions.keys import is_csv
from spokeflow.jobs.ingest import SKIPPED_FILES
from spokeflow.operators import trip_files
from spokeflow.operators.items import read_rows_with_period
from spokeflow.operators.trips import clean_trips
from spokeflow.sources.csv_files import (
    inspect_csv,
    materialize_files,
    get_skipped_files,
)
from spokeflow.sources.files import watch_folder
from spokeflow.sources.month_tables import repartition_by_month
from spokeflow.sources.object_store import ObjectStore
from spokeflow.sources.tables import append_batch, replacing_partitions
from spokeflow.streaming.runner import start_foreach_batch

INGESTED_TRIPS_SCHEMA = ", ".join(
    [
        "file_path STRING, period STRING, departure TIMESTAMP_NTZ",
        *[f"{name} STRING" for name in schemas.TRIP_COLUMNS[1:]],
        "extra MAP<STRING, STRING>",
    ]
)
METRIC_ROWS_SCHEMA = (
    f"bucket STRING, object_key STRING, period STRING, {schemas.METRICS_SCHEMA}"
)


def start_trip_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned trips from each new export in a landing folder to a month-partitioned Parquet table.

    Every trip keeps its ``file_path``. Each micro-batch overwrites its own partition within a month,
    so retries are idempotent. Unreadable files are recorded in ``<table>/_skipped_files``.
    For duplicate column names, the first is used and the rest are kept in ``extra`` under numbered names.
    """

    def ingest_batch(new_files: DataFrame, batch_id: int) -> None:
        files = materialize_files(trip_files.inspect_exports(new_files))
        append_batch(get_skipped_files(files), f"{table}/{SKIPPED_FILES}", batch_id)
        trips = clean_trips(
            trip_files.read_trips_with_extra(files, ["file_path"])
        ).withColumn("batch", lit(batch_id))
        replacing_partitions(repartition_by_month(trips), "period", "batch").parquet(
            table
        )

    return start_foreach_batch(
        watch_folder(spark, source), ingest_batch, checkpoint, interval
    )


def start_metrics_watch(
    spark: SparkSession,
    store_root: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the rows of each new readable metrics file, with ``period`` parsed from the file name."""

    def append_metrics(new_files: DataFrame, batch_id: int) -> None:
        append_batch(read_rows_with_period(inspect_csv(new_files)), table, batch_id)

    file_stream = ObjectStore(spark, store_root).watch_metrics_zone()
    return start_foreach_batch(
        file_stream.filter(is_csv(col("object_key"))),
        append_metrics,
        checkpoint,
        interval,
    )
