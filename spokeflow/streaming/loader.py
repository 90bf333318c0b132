"""Consume a notification queue and load the referenced metrics files into the keyed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.functions.keys import METRICS_ZONE
from spokeflow.jobs.load import load_metrics_files
from spokeflow.operators import notifications
from spokeflow.scratch import materialize
from spokeflow.sources.csv_files import inspect_csv, materialize_files
from spokeflow.sources.object_store import ObjectStore
from spokeflow.sources.tables import append_batch, stream_table
from spokeflow.streaming.runner import start_parquet_append, start_foreach_batch

_ENTRY_POSITION_SCHEMA = "delivery_id BIGINT, record_no INT, entry_no INT"
ROUTED_SCHEMA = (
    f"{_ENTRY_POSITION_SCHEMA}, bucket STRING, object_key STRING, period STRING"
)
DEAD_LETTERS_SCHEMA = (
    f"{_ENTRY_POSITION_SCHEMA}, reason STRING, bucket STRING, object_key STRING"
)


def start_loader(
    spark: SparkSession,
    queue: str,
    store_root: str,
    table: str,
    dead_letters: str,
    checkpoint: str,
    interval: str | None = None,
    multi_line: bool = False,
) -> StreamingQuery:
    """Upsert every metrics file referenced by a notification into the keyed table.

    Each file's current content is read once per batch, regardless of duplicate notifications, so a stale
    notification can't restore old counts. Rejected records are written to ``notifications`` and
    ``rows`` under ``dead_letters``. A storage error fails the query; a restart retries the batch.
    ``multi_line`` supports line breaks in station names, but each file is then read by a single task.
    """
    store = ObjectStore(spark, store_root)

    def load_batch(entries: DataFrame, batch_id: int) -> None:
        files = _inspect_notified_files(
            entries, store, f"{dead_letters}/notifications", batch_id, multi_line
        )
        load_metrics_files(files, table, f"{dead_letters}/rows", batch_id)

    return start_foreach_batch(
        _stream_loader_entries(spark, queue), load_batch, checkpoint, interval
    )


def start_triage(
    spark: SparkSession,
    queue: str,
    store_root: str,
    dead_letters: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write notifications that the loader can't process to the dead-letter table, without loading any data."""
    store = ObjectStore(spark, store_root)

    def triage_batch(entries: DataFrame, batch_id: int) -> None:
        _inspect_notified_files(entries, store, dead_letters, batch_id)

    return start_foreach_batch(
        _stream_loader_entries(spark, queue), triage_batch, checkpoint, interval
    )


def start_router(
    spark: SparkSession,
    queue: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one normalized row per metrics file notification for downstream consumers."""
    metrics_notifications = notifications.get_metrics_notifications(
        stream_table(spark, queue, schemas.DELIVERIES_SCHEMA)
    )
    return start_parquet_append(metrics_notifications, table, checkpoint, interval)


def _stream_loader_entries(spark: SparkSession, queue: str) -> DataFrame:
    return notifications.get_loader_entries(
        stream_table(spark, queue, schemas.DELIVERIES_SCHEMA)
    )


def _inspect_notified_files(
    entries: DataFrame,
    store: ObjectStore,
    dead_letters: str,
    batch_id: int,
    multi_line: bool = False,
) -> DataFrame:
    """Inspect the files referenced by a batch and dead-letter the entries that have no usable file."""
    entries = materialize(entries, store.spark)
    files = materialize_files(
        inspect_csv(store.lookup(entries, f"{METRICS_ZONE}/"), multi_line=multi_line)
    )
    append_batch(notifications.get_dead_letters(entries, files), dead_letters, batch_id)
    return files
