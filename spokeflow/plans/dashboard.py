"""Queries for the dashboard's daily time series, its two sheets and related reports."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.jobs.export import export_daily_series, read_daily_export
from spokeflow.operators import daily, fleet
from spokeflow.plans import inputs
from spokeflow.schemas import DAILY_MEANS
from spokeflow.scratch import create_scratch_folder
from spokeflow.sources.csv_files import inspect_csv
from spokeflow.sources.tables import read_table


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily mean distance, duration, speed and temperature to CSV and read them back."""
    path = f"{create_scratch_folder(spark, 'daily')}/daily_series.csv"
    export_daily_series(inputs.load_trips(spark, data_dir), path)
    return read_daily_export(spark, path)


def daily_metrics_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily files to a typed Parquet extract with year and day of month, and read it back."""
    path = f"{create_scratch_folder(spark, 'daily')}/extract"
    rows = daily.with_date_parts(_load_daily_series(spark, data_dir, "file_path"))
    extract = rows.select("file_path", "date", "year", "day_of_month", *DAILY_MEANS)
    extract.write.parquet(path)
    return spark.read.schema(extract.schema).parquet(path)


def distance_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily mean distances by day of month for the first dashboard sheet."""
    return daily.sums_by_day_of_month(
        _load_daily_series(spark, data_dir), ["avg_distance"]
    ).drop("days")


def temperature_speed_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily mean temperatures and speeds by day of month for the second dashboard sheet."""
    series = _load_daily_series(spark, data_dir)
    return daily.sums_by_day_of_month(series, ["avg_temperature", "avg_speed"]).drop(
        "days"
    )


def trips_to_day_of_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both dashboard sheets directly from the trips."""
    series = daily.daily_means(inputs.load_trips(spark, data_dir))
    return daily.sums_by_day_of_month(
        series, ["avg_distance", "avg_speed", "avg_temperature"]
    )


def daily_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of the daily series over the trailing seven calendar days."""
    return daily.moving_averages(inputs.load_trips(spark, data_dir))


def ridership_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips per day and riding speed by daily temperature."""
    return daily.ridership_by_temperature(inputs.load_trips(spark, data_dir))


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent bikes in use per day, a lower bound on the required fleet size."""
    return fleet.peak_bikes_in_use(read_table(spark, data_dir, "raw_trips"))


def _load_daily_series(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return daily.read_daily_series(
        inspect_csv(read_table(spark, data_dir, "daily_files")), keep
    )
