"""Publish to the object store: monthly trips to the raw zone, and their station counts to the metrics zone."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    xxhash64,
)

from spokeflow.functions import keys
from spokeflow.functions.times import to_utc_timestamp_ntz
from spokeflow.operators.flow import station_flow
from spokeflow.operators.notifications import (
    build_object_created_messages,
    to_queue_payload,
)
from spokeflow.paths import exists, require_outputs_outside_source, write_metadata_file
from spokeflow.schemas import METRICS_COLUMNS, OBJECT_ID_COLUMNS, STATION_NAMES
from spokeflow.scratch import materialize_with_metrics, observe, scratch_scope
from spokeflow.sources.csv_files import (
    has_columns,
    inspect_csv,
    is_readable,
    read_rows,
    materialize_files,
)
from spokeflow.sources.month_files import open_month_files
from spokeflow.sources.object_store import ObjectStore

log = logging.getLogger(__name__)

_MULTILINE_MARKER = "_line_breaks"


@dataclass(frozen=True)
class Site:
    """The destination for one site's metrics: its object store bucket and the loader's queue."""

    store_root: str
    bucket: str
    queue: str

    def note_line_breaks(self, spark: SparkSession) -> None:
        """Write a marker file telling the loader that a published station name contains a line break."""
        write_metadata_file(spark, f"{self.queue}/{_MULTILINE_MARKER}")

    def has_line_breaks(self, spark: SparkSession) -> bool:
        """Return whether the site's metrics files must be read in multi-line mode, without splitting."""
        return exists(spark, f"{self.queue}/{_MULTILINE_MARKER}")


@dataclass(frozen=True)
class UploadReport:
    """The number of source files uploaded and skipped."""

    files_taken: int
    files_skipped: int


def load_raw_zone(
    spark: SparkSession, source: str, store_root: str, bucket: str | None = None
) -> UploadReport:
    """Copy the monthly source files to ``raw/`` in their buckets, creating missing buckets.

    Each file is copied byte for byte and overwrites any previous upload. Unreadable files and leftover metrics
    files are skipped. ``source`` has a subfolder per bucket, unless ``bucket`` specifies a single one.
    Ingest output can be passed as is: each month's part files are combined into one ``yyyy-MM.csv``.
    """
    require_outputs_outside_source(spark, source, store_root)
    with scratch_scope(spark):
        source_files = open_month_files(spark, source, bucket)
        valid_files = _filter_readable_csv(
            source_files.filter(~col("file_name").startswith(keys.METRICS_FILE_PREFIX))
        )
        return _build_upload_report(
            source_files,
            _upload_to_raw_zone(valid_files, ObjectStore(spark, store_root)).count(),
        )


def publish_station_metrics(
    spark: SparkSession,
    source: str,
    store_root: str,
    queue: str,
    bucket: str | None = None,
) -> UploadReport:
    """Upload each monthly trip file, publish its station counts and notify the loader.

    All files are aggregated in one query plan, and only the counts are gathered per file. Files that are
    unreadable or lack a station name column are skipped.
    """
    require_outputs_outside_source(spark, source, store_root, queue)
    store = ObjectStore(spark, store_root)
    with scratch_scope(spark):
        source_files = open_month_files(spark, source, bucket)
        valid_files = materialize_files(
            _filter_readable_csv(source_files).filter(has_columns(*STATION_NAMES))
        )
        raw_file_name = keys.strip_zone_prefix(col("object_key"))
        object_ids = _upload_to_raw_zone(valid_files, store).withColumn(
            "object_key", keys.metrics_key(raw_file_name)
        )
        keyed_files = valid_files.withColumn(
            "object_key", keys.metrics_key(col("file_name"))
        )
        flow = station_flow(
            read_rows(keyed_files, STATION_NAMES, OBJECT_ID_COLUMNS),
            by=OBJECT_ID_COLUMNS,
        )
        return _build_upload_report(
            source_files,
            enqueue_object_created_events(
                store.put_csv(object_ids, flow, METRICS_COLUMNS), queue
            ),
        )


def publish_months(trips: DataFrame, site: Site) -> Sequence[str]:
    """Publish one metrics file for each month of clean trips and notify the loader; return the months."""
    spark = trips.sparkSession
    object_id_exprs = {
        "bucket": lit(site.bucket),
        "object_key": keys.metrics_key(keys.month_file_name(col("period"))),
    }
    with scratch_scope(spark):
        flow, stats = materialize_with_metrics(
            station_flow(trips).withColumns(object_id_exprs),
            months=collect_set("period"),
            line_breaks=count_if(col("station_name").contains("\n")),
        )
        if stats["line_breaks"]:
            site.note_line_breaks(spark)
        object_ids = flow.select(*OBJECT_ID_COLUMNS).distinct()
        enqueue_object_created_events(
            ObjectStore(spark, site.store_root).put_csv(
                object_ids, flow, METRICS_COLUMNS
            ),
            site.queue,
        )
    return sorted(stats["months"])


def refresh_months(
    trips: DataFrame,
    site: Site,
    since: datetime | None = None,
    until: datetime | None = None,
) -> Sequence[str]:
    """Republish the months with trips received in ``[since, until)``; return those months.

    Each month is recomputed from all its trips received before ``until``. Other months' files are unchanged.
    """
    if until is not None:
        trips = trips.filter(col("received_at") < _timestamp_ntz_literal(until))
    if since is not None:
        new_trips = trips.filter(col("received_at") >= _timestamp_ntz_literal(since))
        trips = trips.filter(
            col("period").isin(new_trips.agg(collect_set("period")).first()[0])
        )
    return publish_months(trips, site)


def enqueue_object_created_events(objects: DataFrame, queue: str) -> int:
    """Append one object-created event per object to the loader's queue; return the number of events."""
    events = build_object_created_messages(objects).select(
        xxhash64(lit(uuid.uuid4().hex), "message").alias("delivery_id"),
        to_utc_timestamp_ntz(current_timestamp()).alias("received_at"),
        to_queue_payload(col("message")).alias("payload"),
    )
    events, observation = observe(events, deliveries=count("*"))
    events.write.mode("append").parquet(queue)
    log.info("announced %d objects in %s", observation.get["deliveries"], queue)
    return observation.get["deliveries"]


def _filter_readable_csv(files: DataFrame) -> DataFrame:
    return inspect_csv(files.filter(keys.is_csv(col("file_name")))).filter(
        is_readable()
    )


def _upload_to_raw_zone(files: DataFrame, store: ObjectStore) -> DataFrame:
    return store.put(files.withColumn("object_key", keys.raw_key(col("file_name"))))


def _build_upload_report(source_files: DataFrame, uploaded_count: int) -> UploadReport:
    return UploadReport(uploaded_count, source_files.count() - uploaded_count)


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
