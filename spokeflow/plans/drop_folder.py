"""Queries that ingest raw exports from the drop folder and inspect each ingestion step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, octet_length

from spokeflow.functions.keys import is_listed
from spokeflow.jobs import ingest, publish
from spokeflow.jobs.end_to_end import Workspace, run_all_stages
from spokeflow.jobs.export import read_station_export
from spokeflow.operators import trip_files
from spokeflow.plans import inputs
from spokeflow.schemas import STATION_NAMES, TRIP_COLUMNS
from spokeflow.scratch import create_scratch_folder
from spokeflow.sources.csv_files import inspect_csv, read_rows, get_skipped_files
from spokeflow.sources.month_tables import read_month_csv
from spokeflow.sources.object_store import ObjectStore
from spokeflow.sources.tables import read_table, table_path


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drop folder into cleaned monthly CSV files and read back their trips and notes."""
    output_dir = create_scratch_folder(spark, "months")
    report = ingest.ingest_trips(spark, table_path(data_dir, "trip_files"), output_dir)
    trips = read_month_csv(spark, output_dir, report.columns)
    note = from_json("extra", "note STRING")["note"]
    return trips.select("period", *TRIP_COLUMNS, note.alias("note"))


def trip_files_to_bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from the drop folder to the BI export, and read the export back."""
    workspace = Workspace(create_scratch_folder(spark, "site"))
    run_all_stages(spark, table_path(data_dir, "trip_files"), workspace)
    return read_station_export(spark, workspace.export, include_period=True)


def trip_files_to_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drop folder, land and publish the monthly files, and count column values in the raw zone."""
    scratch_dir = create_scratch_folder(spark, "upload")
    months_dir = f"{scratch_dir}/months"
    store = ObjectStore(spark, f"{scratch_dir}/store")
    report = ingest.ingest_trips(spark, table_path(data_dir, "trip_files"), months_dir)
    publish.publish_station_metrics(
        spark, months_dir, store.root, f"{scratch_dir}/queue", bucket="trips"
    )
    raw_zone_rows = read_rows(
        inspect_csv(store.raw_zone()), report.columns, ["object_key"]
    )
    return trip_files.count_column_values(raw_zone_rows, "object_key")


def list_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that ingestion would try to read, with their modification time and size."""
    listed_files = read_table(spark, data_dir, "trip_files").filter(
        is_listed(col("file_path"))
    )
    return listed_files.select(
        "file_path", "modified_at", octet_length("content").cast("bigint").alias("size")
    )


def raw_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status, encoding and row counts of every file."""
    return trip_files.build_file_report(read_table(spark, data_dir, "trip_files"))


def csv_skip_unreadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed files that ingestion skips entirely, with the reason."""
    return get_skipped_files(inputs.load_exports(spark, data_dir))


def csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by station name and file encoding to check that Latin-1 names decode consistently."""
    files = trip_files.lowercase_headers(inputs.load_exports(spark, data_dir))
    rows = read_rows(
        files.withColumn("encoding", trip_files.encoding_name()),
        STATION_NAMES,
        ["encoding"],
    )
    return rows.groupBy("encoding", "departure_name").agg(count("*").alias("row_count"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of all readable files by lowercased header, with non-standard columns in ``extra``."""
    return trip_files.with_extra_as_json(
        trip_files.read_trips_with_extra(
            inputs.load_exports(spark, data_dir), ["file_path"]
        )
    )


def copied_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each export that also appear in an older export and so inflate the totals."""
    return trip_files.count_cross_file_duplicates(inputs.load_exports(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its rows."""
    return trip_files.infer_column_types(inputs.load_exports(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift across files and the completeness of each column in their union."""
    return trip_files.header_drift(inputs.load_exports(spark, data_dir))
