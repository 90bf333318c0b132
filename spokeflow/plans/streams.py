"""Streaming queries over files and trips, each run until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from spokeflow.schemas import DAILY_MEANS, ITEM_COLUMNS
from spokeflow.scratch import create_scratch_folder
from spokeflow.sources.keyed_table import metrics_table
from spokeflow.sources.tables import read_if_present, table_path
from spokeflow.streaming import files, trips


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive and summarize the trips by file and month."""
    table_dir = _run_until_caught_up(
        spark, files.start_trip_ingest, table_path(data_dir, "trip_files")
    )
    return (
        read_if_present(spark, table_dir, files.INGESTED_TRIPS_SCHEMA)
        .groupBy("file_path", "period")
        .agg(
            count("*").alias("trips"),
            F.min("departure").alias("first_departure"),
            F.max("departure").alias("last_departure"),
        )
    )


def stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows from metrics files as they arrive and return the resulting table."""
    table_dir = _run_until_caught_up(
        spark, files.start_metrics_watch, table_path(data_dir, "bucket_objects")
    )
    return read_if_present(spark, table_dir, files.METRIC_ROWS_SCHEMA)


def stream_station_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a keyed table of station flow directly from the trip stream."""
    table_dir = _run_until_caught_up(
        spark, trips.start_station_flow, table_path(data_dir, "raw_trips")
    )
    return metrics_table(spark, table_dir).read().select(*ITEM_COLUMNS)


def stream_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily averages from the trip stream."""
    table_dir = _run_until_caught_up(
        spark, trips.start_daily_averages, table_path(data_dir, "raw_trips")
    )
    return (
        trips.daily_table(spark, table_dir).read().select("date", "trips", *DAILY_MEANS)
    )


def stream_station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly departures and returns per station, deduplicating redelivered trips."""
    table_dir = _run_until_caught_up(
        spark, trips.start_hourly_flow, table_path(data_dir, "raw_trips")
    )
    return trips.hourly_table(spark, table_dir).read()


def _run_until_caught_up(
    spark: SparkSession, start: Callable[..., StreamingQuery], source: str
) -> str:
    """Run a streaming job over all available input and return the path of its new output table."""
    folder = create_scratch_folder(spark, "stream")
    start(spark, source, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return f"{folder}/table"
