"""Queries that load, audit and export the keyed table of monthly station counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeflow.jobs import export, load, repair
from spokeflow.operators import audits, items, puts
from spokeflow.operators.flow import station_flow
from spokeflow.plans import inputs
from spokeflow.schemas import ITEM_COLUMNS, OBJECT_ID_COLUMNS
from spokeflow.scratch import create_scratch_folder
from spokeflow.sources import json_lines
from spokeflow.sources.keyed_table import metrics_table
from spokeflow.sources.tables import read_if_present, read_table, table_path


def scan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all items from the keyed table."""
    return (
        metrics_table(spark, table_path(data_dir, "stored_metrics"))
        .read()
        .select(*ITEM_COLUMNS)
    )


def metric_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build metric items from the raw trips."""
    return items.to_items(
        station_flow(inputs.load_trips(spark, data_dir)), col("period")
    ).select(*ITEM_COLUMNS)


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the put requests into a copy of the keyed table and return the result."""
    scratch_dir = create_scratch_folder(spark, "upsert")
    table = inputs.copy_keyed_table(spark, data_dir, f"{scratch_dir}/table")
    load.apply_puts(
        read_table(spark, data_dir, "item_puts"),
        table.path,
        f"{scratch_dir}/quarantine",
    )
    return table.read().select(*ITEM_COLUMNS)


def load_period_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each bucket's first raw month directly into a copy of the keyed table and return the result."""
    table = inputs.copy_keyed_table(
        spark, data_dir, create_scratch_folder(spark, "table")
    )
    load.load_period_direct(spark, table_path(data_dir, "bucket_objects"), table.path)
    return table.read().select(*ITEM_COLUMNS)


def backfill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new keyed table from all metrics files and return each item with its source file."""
    scratch_dir = create_scratch_folder(spark, "backfill")
    table = metrics_table(spark, f"{scratch_dir}/table")
    load.backfill_metrics(
        spark,
        table_path(data_dir, "bucket_objects"),
        table.path,
        f"{scratch_dir}/quarantine",
    )
    return table.read().select(*ITEM_COLUMNS, *OBJECT_ID_COLUMNS)


def repair_store_by_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the put requests, reload all metrics files over them, and return the per-item reload audit."""
    scratch_dir = create_scratch_folder(spark, "repair")
    store_path = table_path(data_dir, "bucket_objects")
    table = inputs.copy_keyed_table(spark, data_dir, f"{scratch_dir}/table")
    audit_path = f"{scratch_dir}/audit"
    load.apply_puts(
        read_table(spark, data_dir, "item_puts"),
        table.path,
        f"{scratch_dir}/quarantine",
    )
    repair.repair_by_reload(
        spark,
        f"{scratch_dir}/queue",
        store_path,
        table.path,
        f"{scratch_dir}/dead_letters",
        f"{scratch_dir}/checkpoint",
        audit_path,
    )
    return read_if_present(spark, audit_path, repair.RELOAD_AUDIT_SCHEMA)


def reconcile_store_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that differ between the keyed table and the metrics files."""
    expected = items.get_latest_items(
        items.read_versioned_rows(inputs.load_metrics_files(spark, data_dir))
    )
    return audits.reconcile_items(expected, scan_metrics(spark, data_dir))


def export_station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keyed table as one CSV file for a BI tool, and read that file back."""
    path = f"{create_scratch_folder(spark, 'export')}/station_metrics.csv"
    report = export.export_station_metrics(
        spark, table_path(data_dir, "stored_metrics"), path
    )
    return export.read_station_export(spark, path, multi_line=report.multi_line)


def export_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows with their month, for BI tools that read tables rather than files."""
    return items.to_export_rows(scan_metrics(spark, data_dir), include_period=True)


def station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the exported counts per station, with net flow and share of traffic."""
    return items.station_totals(scan_metrics(spark, data_dir))


def encode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the keyed table as tagged JSON items, write them as JSON Lines and return them."""
    encoded = puts.encode_items(scan_metrics(spark, data_dir))
    json_lines.write_json_lines(
        encoded, "item", f"{create_scratch_folder(spark, 'dump')}/items"
    )
    return encoded


def decode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the put requests to a JSON Lines log, then read and decode them. Missing counts default to 0."""
    path = f"{create_scratch_folder(spark, 'puts')}/log"
    json_lines.write_put_log(read_table(spark, data_dir, "item_puts"), path)
    decoded = puts.decode_items(json_lines.read_put_log(spark, path))
    return (
        puts.fill_missing_counts(decoded)
        .select("put_id", "status", *ITEM_COLUMNS)
        .distinct()
    )


def metric_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every item version and its validity interval to a history table, and read it back."""
    path = f"{create_scratch_folder(spark, 'history')}/versions"
    history = puts.build_item_history(
        puts.decode_items(read_table(spark, data_dir, "item_puts"))
    )
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)
