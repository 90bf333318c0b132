"""Batch loads into the keyed table. See ``streaming.loader`` for the usual, notification-driven path."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from spokeflow.frames import latest_per_key
from spokeflow.functions import keys
from spokeflow.jobs.publish import enqueue_object_created_events
from spokeflow.operators import items, puts
from spokeflow.operators.flow import station_flow
from spokeflow.schemas import ITEM_KEY, OBJECT_ID_COLUMNS, STATION_NAMES
from spokeflow.scratch import materialize, materialize_with_metrics, scratch_scope
from spokeflow.sources.csv_files import (
    has_columns,
    inspect_csv,
    read_rows,
    get_skipped_files,
)
from spokeflow.sources.keyed_table import metrics_table
from spokeflow.sources.object_store import ObjectStore
from spokeflow.sources.tables import append_batch

log = logging.getLogger(__name__)


def load_period_direct(spark: SparkSession, store_root: str, table: str) -> int:
    """Aggregate each bucket's first raw file directly into the keyed table; return the number of stations loaded.

    This checks a new site's data without metrics files or notifications. The counts overwrite stored
    items regardless of their age. A bucket is skipped if its first file is invalid.
    """
    store = ObjectStore(spark, store_root)
    with scratch_scope(spark):
        files = inspect_csv(store.lookup(store.first_csv(keys.RAW_ZONE), keys.RAW_ZONE))
        valid_files = files.filter(has_columns(*STATION_NAMES)).withColumnRenamed(
            "modified_at", "written_at"
        )
        version_cols = items.FILE_VERSION_COLUMNS
        flow = station_flow(
            read_rows(valid_files, STATION_NAMES, version_cols), by=version_cols
        )
        station_items = items.to_items(
            flow, keys.period_from_raw_key(col("object_key")), version_cols
        )
        station_count = metrics_table(spark, table).upsert(
            latest_per_key(station_items, ITEM_KEY, version_cols)
        )
    log.info("loaded %d stations into %s", station_count, table)
    return station_count


def backfill_metrics(
    spark: SparkSession,
    store_root: str,
    table: str,
    quarantine: str,
    batch: str | None = None,
) -> int:
    """Load every metrics file in the store, with or without a notification; return the number of items.

    Unreadable files and rejected rows are recorded in ``files`` and ``rows`` under ``quarantine``.
    """
    with scratch_scope(spark):
        files = inspect_csv(ObjectStore(spark, store_root).metrics_zone())
        append_batch(
            get_skipped_files(files, OBJECT_ID_COLUMNS), f"{quarantine}/files", batch
        )
        return load_metrics_files(files, table, f"{quarantine}/rows", batch).count()


def load_metrics_files(
    files: DataFrame, table: str, quarantine: str, batch: int | str | None
) -> DataFrame:
    """Upsert inspected metrics files and quarantine their rejected rows; return their items.

    An item from a newer metrics file is never overwritten, so load order doesn't matter. An item
    from any other writer is always overwritten, even if it is newer.
    """
    target = metrics_table(files.sparkSession, table)
    extent = target.extent(keys.period_from_metrics_key(col("object_key")))
    rows, stats = materialize_with_metrics(
        items.read_versioned_rows(files), rejected=count("reason"), **extent
    )
    if stats.pop("rejected"):
        append_batch(items.get_rejected_rows(rows), quarantine, batch)
    latest_items = items.get_latest_items(rows)
    target.merge(
        latest_items,
        [keys.is_metrics_key(col("object_key")), *items.FILE_VERSION_COLUMNS],
        **stats,
    )
    return latest_items


def apply_puts(
    requests: DataFrame, table: str, quarantine: str, batch: str | None = None
) -> int:
    """Upsert the latest write request per key into the keyed table; return the number of keys written.

    Invalid requests are written to ``quarantine`` with their status.
    """
    spark = requests.sparkSession
    with scratch_scope(spark):
        invalid_payload = when(~puts.is_valid_item(), col("item"))
        decoded = materialize(
            puts.decode_items(requests).withColumn("item", invalid_payload)
        )
        append_batch(
            decoded.filter(~puts.is_valid_item()).select(*requests.columns, "status"),
            quarantine,
            batch,
        )
        return metrics_table(spark, table).upsert(
            puts.get_latest_writes(decoded), puts.PUT_VERSION_COLUMNS
        )


def replay_metrics(
    spark: SparkSession, store_root: str, queue: str, everything: bool = False
) -> int:
    """Re-enqueue notifications for each bucket's first metrics file, or for all of them; return the count."""
    store = ObjectStore(spark, store_root)
    with scratch_scope(spark):
        files = (
            store.metrics_csv() if everything else store.first_csv(keys.METRICS_ZONE)
        )
        return enqueue_object_created_events(files, queue)
