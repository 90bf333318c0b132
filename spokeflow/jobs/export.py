"""Exports for downstream tools: the two BI files, and JSON lines for a key-value store or a queue."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from spokeflow import schemas
from spokeflow.frames import create_empty_df
from spokeflow.operators.daily import daily_means
from spokeflow.operators.items import to_export_rows
from spokeflow.paths import exists
from spokeflow.scratch import observe
from spokeflow.sources.csv_sinks import CSV_OPTIONS, write_csv_file
from spokeflow.sources.keyed_table import metrics_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """The number of rows exported, and whether any has a line break inside a quoted field."""

    rows: int = 0
    multi_line: bool = False


def export_station_metrics(
    spark: SparkSession, table: str, output: str, include_period: bool = False
) -> ExportReport:
    """Write the whole keyed table to a single CSV file, as UTF-8 with a byte order mark.

    Overwrites any previous export. If the table is empty, nothing is written and the previous export is kept.
    """
    items = metrics_table(spark, table).read()
    if items.isEmpty():
        log.warning("nothing to export: %s is empty", table)
        return ExportReport()
    export_df, observation = observe(
        to_export_rows(items, include_period),
        row_count=count("*"),
        line_breaks=count_if(col("station_name").contains("\n")),
    )
    write_csv_file(export_df, output, byte_order_mark=True)
    return ExportReport(
        observation.get["row_count"], observation.get["line_breaks"] > 0
    )


def read_station_export(
    spark: SparkSession,
    path: str,
    include_period: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a station export, returning no rows if it doesn't exist. ``multi_line`` makes the file unsplittable."""
    schema = (
        f"period STRING, {schemas.METRICS_SCHEMA}"
        if include_period
        else schemas.METRICS_SCHEMA
    )
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).csv(path, multiLine=multi_line, **CSV_OPTIONS)


def export_daily_series(trips: DataFrame, output: str) -> None:
    """Write the daily means of clean trips to a single, separate UTF-8 CSV file for the dashboard."""
    write_csv_file(
        daily_means(trips).select(*schemas.DAILY_COLUMNS).orderBy("date"), output
    )


def read_daily_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by :func:`export_daily_series`, using its declared schema."""
    return spark.read.schema(schemas.DAILY_SERIES_SCHEMA).csv(path, **CSV_OPTIONS)
