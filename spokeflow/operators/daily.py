"""Daily time series for the dashboard, and reports derived from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    dayofmonth,
    explode,
    floor,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
    year,
)

from spokeflow.functions.numbers import decimal_number, finite
from spokeflow.functions.times import parse_date
from spokeflow.schemas import DAILY_COLUMNS, DAILY_MEANS, MEASURES
from spokeflow.sources.csv_files import read_rows

PLAUSIBLE_TEMPERATURES = (-60, 60)


def daily_means(trips: DataFrame) -> DataFrame:
    """Count trips and average each measure's finite values per departure date. Supports streaming."""
    means = [
        avg(finite(col(name))).alias(mean_col)
        for name, mean_col in zip(MEASURES, DAILY_MEANS)
    ]
    return trips.groupBy(_departure_date()).agg(count("*").alias("trips"), *means)


def read_daily_series(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Read inspected daily files into typed rows. A malformed field becomes null without affecting its row."""
    return read_rows(files, DAILY_COLUMNS, keep).select(
        *keep,
        parse_date(col("date")).alias("date"),
        *[decimal_number(col(mean_col)).alias(mean_col) for mean_col in DAILY_MEANS],
    )


def with_date_parts(series: DataFrame) -> DataFrame:
    """Add the ``year`` and ``day_of_month`` columns that the dashboard groups by."""
    return series.withColumns(
        {"year": year("date"), "day_of_month": dayofmonth("date")}
    )


def sums_by_day_of_month(series: DataFrame, mean_cols: Sequence[str]) -> DataFrame:
    """Sum daily means by day of month across all months, matching the dashboard's sheets.

    ``days`` is the number of rows summed. Rows without a date are grouped under a null day.
    """
    sums = [F.sum(mean_col).alias(f"sum_{mean_col}") for mean_col in mean_cols]
    return (
        with_date_parts(series)
        .groupBy("day_of_month")
        .agg(count("*").alias("days"), *sums)
    )


def moving_averages(trips: DataFrame, window_days: int = 7) -> DataFrame:
    """For each date with trips, average each measure over trips in the trailing ``window_days`` calendar days.

    Daily totals are exploded to the dates they contribute to, which avoids an unpartitioned window.
    """
    daily_totals = trips.groupBy(_departure_date()).agg(
        count("*").alias("trips"),
        *[F.sum(finite(col(name))).alias(f"{name}_sum") for name in MEASURES],
        *[count(finite(col(name))).alias(f"{name}_count") for name in MEASURES],
    )
    means = [
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
            f"{name}_{window_days}d"
        )
        for name in MEASURES
    ]
    return (
        daily_totals.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            F.sum(when(col("age") == 0, col("trips"))).alias("trips"),
            F.sum("trips").alias(f"trips_{window_days}d"),
            *means,
        )
        .filter(col("trips").isNotNull())
    )


def ridership_by_temperature(trips: DataFrame, bin_width: int = 5) -> DataFrame:
    """Bin days by mean temperature and compute trips per day and mean speed for each bin."""
    speed = finite(col("speed"))
    daily_stats = trips.groupBy(_departure_date()).agg(
        count("*").alias("trips"),
        F.sum(speed).alias("speed_sum"),
        count(speed).alias("speed_count"),
        avg(plausible_temperature()).alias("temperature"),
    )
    # Round first so that floating-point summation order can't push a mean on a bin edge into the bin below.
    bin_start = floor(F.round("temperature", 10) / bin_width) * bin_width
    return daily_stats.groupBy(bin_start.cast("int").alias("band_start")).agg(
        count("*").alias("days"),
        F.sum("trips").alias("trips"),
        avg("trips").alias("trips_per_day"),
        try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("avg_speed"),
    )


def plausible_temperature() -> Column:
    """Return the trip's temperature, or null if it is outside the plausible range."""
    return when(col("temperature").between(*PLAUSIBLE_TEMPERATURES), col("temperature"))


def _departure_date() -> Column:
    return to_date("departure").alias("date")
