"""Fleet utilization metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, struct, to_date

from spokeflow.functions.times import hour_start
from spokeflow.operators.trips import (
    clean_trips,
    deduplicate_with_counts,
    with_return_time,
)


def peak_bikes_in_use(raw_trips: DataFrame) -> DataFrame:
    """Return the peak number of bikes in use, and when it was first reached, per date on which a ride starts or ends.

    A bike is in use over the half-open interval [departure, return), regardless of its length. Duplicate trips count
    once. Running totals are computed within each hour and then across hours, which keeps the global window small.
    """
    departure = col("departure")
    returned_at = col("returned_at")
    trips = with_return_time(clean_trips(deduplicate_with_counts(raw_trips))).filter(
        returned_at > departure
    )
    midnight_events = [
        (to_date(ts).cast("timestamp_ntz"), 0) for ts in (departure, returned_at)
    ]
    events = [(departure, 1), (returned_at, -1), *midnight_events]
    hourly_stats = (
        trips.select(
            inline(
                array(
                    *[
                        struct(ts.alias("at"), lit(delta).alias("bikes"))
                        for ts, delta in events
                    ]
                )
            )
        )
        .groupBy(hour_start(col("at")).alias("hour"), "at")
        .agg(F.sum("bikes").alias("bikes"))
        .withColumn(
            "level", F.sum("bikes").over(Window.partitionBy("hour").orderBy("at"))
        )
        .groupBy("hour")
        .agg(F.sum("bikes").alias("bikes"), *_peak_aggregates("level", "at"))
    )
    in_use_before_hour = F.sum("bikes").over(Window.orderBy("hour")) - col("bikes")
    active_hours = hourly_stats.withColumn(
        "level", in_use_before_hour + col("level")
    ).filter(col("level") > 0)
    return active_hours.groupBy(to_date("hour").alias("date")).agg(
        *_peak_aggregates("peak_bikes", "peak_at")
    )


def _peak_aggregates(level_alias: str, time_alias: str) -> list[Column]:
    return [
        F.max("level").alias(level_alias),
        min_by("at", struct(-col("level"), "at")).alias(time_alias),
    ]
