"""Repair drift by reconciling metrics files with their raw files, and the keyed table with the metrics files."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from spokeflow.functions import keys
from spokeflow.jobs.publish import enqueue_object_created_events
from spokeflow.operators import audits, items
from spokeflow.operators.flow import station_flow
from spokeflow.schemas import (
    ITEM_COLUMNS,
    ITEMS_SCHEMA,
    METRICS_SCHEMA,
    METRICS_COLUMNS,
    OBJECT_ID_COLUMNS,
    STATION_NAMES,
)
from spokeflow.scratch import materialize, scratch_scope
from spokeflow.sources.csv_files import (
    has_columns,
    inspect_csv,
    is_readable,
    read_rows,
    materialize_files,
)
from spokeflow.sources.keyed_table import metrics_table
from spokeflow.sources.object_store import ObjectStore
from spokeflow.sources.tables import append_batch
from spokeflow.streaming.loader import start_loader

RECOUNT_AUDIT_SCHEMA = (
    f"bucket STRING, metrics_key STRING, {METRICS_SCHEMA}, "
    "published_departures BIGINT, published_returns BIGINT, republished BOOLEAN"
)
RELOAD_AUDIT_SCHEMA = f"{ITEMS_SCHEMA}, outcome STRING"


def recount_metrics(
    spark: SparkSession, store_root: str, queue: str, audit: str
) -> int:
    """Recount every raw file, republish mismatched metrics files and notify the loader; return the number republished.

    The comparison is appended to the ``audit`` table before anything is overwritten. A missing or unreadable
    metrics file is a mismatch if its raw file has any trips. Raw files that are unreadable or lack a station name
    column are skipped.
    """
    store = ObjectStore(spark, store_root)
    file_name = keys.strip_zone_prefix(col("object_key"))
    with scratch_scope(spark):
        monthly_files = inspect_csv(
            store.raw_zone().filter(keys.is_csv(file_name) & ~file_name.contains("/"))
        )
        valid_files = monthly_files.filter(is_readable() & has_columns(*STATION_NAMES))
        raw_files = materialize_files(
            valid_files.withColumn("object_key", keys.metrics_key(file_name))
        )
        flow = materialize(
            station_flow(
                read_rows(raw_files, STATION_NAMES, OBJECT_ID_COLUMNS),
                by=OBJECT_ID_COLUMNS,
            )
        )
        published = items.read_metric_rows(
            inspect_csv(store.lookup(raw_files, keys.METRICS_ZONE)), OBJECT_ID_COLUMNS
        )
        comparison = materialize(audits.reconcile_published_metrics(flow, published))
        append_batch(comparison.withColumnRenamed("object_key", "metrics_key"), audit)

        mismatched = (
            comparison.filter("republished").select(*OBJECT_ID_COLUMNS).distinct()
        )
        return enqueue_object_created_events(
            store.put_csv(
                mismatched,
                flow.join(mismatched, list(OBJECT_ID_COLUMNS), "left_semi"),
                METRICS_COLUMNS,
            ),
            queue,
        )


def repair_by_reload(
    spark: SparkSession,
    queue: str,
    store_root: str,
    table: str,
    dead_letters: str,
    checkpoint: str,
    audit: str,
) -> None:
    """Enqueue every metrics file and run the loader, reverting other writers' changes to those files' items.

    Nothing is deleted. Each item is appended to the ``audit`` table with its reload ``outcome``.
    """
    store = ObjectStore(spark, store_root)
    target = metrics_table(spark, table)
    with scratch_scope(spark):
        items_before = materialize(target.read().select(*ITEM_COLUMNS))
        files = store.metrics_zone().select(
            *OBJECT_ID_COLUMNS, col("modified_at").alias("written_at")
        )
        enqueue_object_created_events(files, queue)
        start_loader(
            spark, queue, store_root, table, dead_letters, checkpoint
        ).awaitTermination()
        append_batch(
            audits.classify_reload_outcomes(items_before, target.read(), files), audit
        )
