"""Queries that land monthly files, publish their metrics, and audit the raw and metrics zones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeflow.functions import keys
from spokeflow.jobs import publish, repair
from spokeflow.jobs.end_to_end import Workspace
from spokeflow.jobs.restore import restore_store
from spokeflow.operators import audits, items
from spokeflow.plans import inputs
from spokeflow.schemas import (
    COUNTS,
    ITEM_KEY,
    METRICS_COLUMNS,
    OBJECT_ID_COLUMNS,
    STATION_NAMES,
    TRIP_COLUMNS,
)
from spokeflow.scratch import materialize, create_scratch_folder
from spokeflow.sources.csv_files import inspect_csv, read_rows
from spokeflow.sources.keyed_table import metrics_table
from spokeflow.sources.object_store import ObjectStore
from spokeflow.sources.tables import (
    append_batch,
    read_if_present,
    read_table,
    table_path,
)


def validate_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pending file is readable, has the required columns and matches the month in its name."""
    return audits.validate_month_files(read_table(spark, data_dir, "month_files"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the pending monthly files, with every column as a string."""
    return read_rows(
        inspect_csv(_read_pending_csv_files(spark, data_dir)),
        TRIP_COLUMNS,
        ["bucket", "file_name"],
    )


def object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the raw and metrics object keys for each pending CSV file."""
    file_name = col("file_name")
    return _read_pending_csv_files(spark, data_dir).select(
        "bucket",
        file_name,
        keys.raw_key(file_name).alias("raw_key"),
        keys.metrics_key(file_name).alias("metrics_key"),
    )


def first_csv_under_prefix(
    spark: SparkSession, data_dir: str, prefix: str = keys.RAW_ZONE
) -> DataFrame:
    """Return each bucket's first CSV file under ``prefix``, which is the one a direct load would read."""
    return inputs.open_object_store(spark, data_dir).first_csv(prefix)


def load_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pending files in a copy of the store and read the trips back from the raw zone."""
    store = ObjectStore(spark, create_scratch_folder(spark, "store"))
    restore_store(spark, table_path(data_dir, "bucket_objects"), store.root)
    publish.load_raw_zone(spark, table_path(data_dir, "month_files"), store.root)
    raw_files = inspect_csv(store.raw_zone().filter(keys.is_csv(col("object_key"))))
    return read_rows(raw_files, ["departure", *STATION_NAMES], OBJECT_ID_COLUMNS)


def publish_station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one metrics file per pending monthly file and read the published files back."""
    folder = create_scratch_folder(spark, "publish")
    store = ObjectStore(spark, f"{folder}/store")
    publish.publish_station_metrics(
        spark, table_path(data_dir, "month_files"), store.root, f"{folder}/queue"
    )
    return items.read_rows_with_period(inspect_csv(store.metrics_zone())).drop("period")


def refresh_late_months(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Publish and load trips received before ``cutoff``, then refresh the months with late-arriving trips.

    Returns each final item along with its counts from the first run.
    """
    workspace = Workspace(create_scratch_folder(spark, "site"))
    trips = inputs.load_trips(spark, data_dir)
    table = metrics_table(spark, workspace.table)

    publish.refresh_months(trips, workspace.site, until=cutoff)
    workspace.load_announced(spark)
    count_aliases = {column: f"first_{column}" for column in COUNTS}
    first_run_df = materialize(
        table.read().select(*ITEM_KEY, *COUNTS).withColumnsRenamed(count_aliases)
    )

    republished_months = publish.refresh_months(trips, workspace.site, since=cutoff)
    workspace.load_announced(spark)
    return (
        table.read()
        .join(first_run_df, list(ITEM_KEY), "left")
        .select(col("date").alias("period"), *METRICS_COLUMNS, *count_aliases.values())
        .withColumn("republished", col("period").isin(republished_months))
    )


def recount_published_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the raw zone in a copy of the store, republish mismatched months, and return the audit table."""
    folder = create_scratch_folder(spark, "recount")
    restore_store(spark, table_path(data_dir, "bucket_objects"), f"{folder}/store")
    repair.recount_metrics(
        spark, f"{folder}/store", f"{folder}/queue", f"{folder}/audit"
    )
    return read_if_present(spark, f"{folder}/audit", repair.RECOUNT_AUDIT_SCHEMA)


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows in the metrics zone, labelled with the month from their file name."""
    return items.read_rows_with_period(inputs.load_metrics_files(spark, data_dir))


def rejected_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine metrics rows with invalid counts and read them back."""
    rejected_df = items.get_rejected_rows(
        items.read_versioned_rows(inputs.load_metrics_files(spark, data_dir))
    )
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    append_batch(rejected_df, quarantine_dir)
    return read_if_present(spark, quarantine_dir, rejected_df.schema.toDDL())


def months_awaiting_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months in the raw zone still need their metrics computed."""
    store = inputs.open_object_store(spark, data_dir)
    return audits.months_awaiting_metrics(store.raw_zone(), store.metrics_csv())


def metrics_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that total departures equal total returns in each metrics file."""
    return audits.check_metrics_balance(
        inputs.open_object_store(spark, data_dir).metrics_zone()
    )


def _read_pending_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "month_files").filter(
        keys.is_csv(col("file_name"))
    )
