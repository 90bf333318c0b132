"""Monthly and per-run summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    lit,
    map_from_arrays,
    percentile_approx,
    regr_intercept,
    regr_slope,
    struct,
    to_date,
    trunc,
    when,
)

from spokeflow.functions.numbers import finite
from spokeflow.operators.daily import plausible_temperature
from spokeflow.operators.flow import station_flow
from spokeflow.operators.items import to_export_rows
from spokeflow.operators.trips import with_departure_time

MAX_PLAUSIBLE_SPEED = 50
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def month_coverage(trips: DataFrame) -> DataFrame:
    """Return the trip count, active days, and first and last departure for each month with trips."""
    # A bitmask with one bit per day of the month counts distinct days without a second shuffle.
    day_bit = expr("shiftleft(1L, dayofmonth(departure))")
    return trips.groupBy("period").agg(
        count("*").alias("trips"),
        bit_count(bit_or(day_bit)).cast("bigint").alias("active_days"),
        F.min("departure").alias("first_departure"),
        F.max("departure").alias("last_departure"),
    )


def month_completeness(
    trips: DataFrame, cutoff_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the share of each month's trips received within each of ``cutoff_days`` after month end.

    Use this to decide how long to wait before publishing a month, and how long to keep refreshing it.
    """
    days_late = datediff(to_date("received_at"), last_day(to_date("departure")))
    shares = [
        (count_if(days_late <= days) / count("*")).alias(f"share_by_day_{days}")
        for days in cutoff_days
    ]
    return trips.groupBy("period").agg(
        count("*").alias("trips"),
        *shares,
        greatest(F.max(days_late), lit(0)).alias("days_to_complete"),
    )


def run_counts(raw_trips: DataFrame, items: DataFrame) -> DataFrame:
    """Return a single row with counts of loaded and dropped trips, months, stations and exported items."""
    flow = station_flow(
        with_departure_time(raw_trips).withColumn(
            "period", trunc(to_date("departure"), "month")
        )
    )
    is_valid = col("period").isNotNull()
    summary = flow.agg(
        coalesce(F.sum("departure_count"), lit(0)).alias("rows_loaded"),
        coalesce(F.sum(when(~is_valid, col("departure_count"))), lit(0)).alias(
            "rows_dropped"
        ),
        count_distinct("period").alias("months"),
        count_distinct(when(is_valid, col("station_name"))).alias("stations"),
    )
    return summary.withColumn(
        "rows_exported", to_export_rows(items).agg(count("*")).scalar()
    )


def measure_quantiles(
    trips: DataFrame,
    measures: Sequence[str] = ("distance", "duration", "speed"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate monthly percentiles of each measure's finite values, using sketches merged across tasks."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(finite(col(name))).alias("value_count"),
            percentile_approx(finite(col(name)), quantiles, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in measures
    ]
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        trips.groupBy("period")
        .agg(array(*summaries).alias("summaries"))
        .select("period", inline("summaries"))
        .select(
            "period",
            "measure",
            "value_count",
            explode(percentile_map).alias("percentile", "estimate"),
        )
        .select("period", "measure", "percentile", "value_count", "estimate")
    )


def speed_temperature_fit(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of speed on temperature per month, excluding implausible trips."""
    speed = col("speed")
    is_plausible = (
        (speed > 0)
        & (speed <= MAX_PLAUSIBLE_SPEED)
        & plausible_temperature().isNotNull()
    )
    has_variance = F.min("temperature") < F.max("temperature")
    return (
        trips.filter(is_plausible)
        .groupBy("period")
        .agg(
            count("*").alias("trips"),
            when(has_variance, regr_slope("speed", "temperature")).alias("slope"),
            when(has_variance, regr_intercept("speed", "temperature")).alias(
                "intercept"
            ),
        )
    )
