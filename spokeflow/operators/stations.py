"""Hourly, weekly and seasonal station usage metrics.

Rows are pre-aggregated into time buckets before window functions are applied, so per-task memory
stays bounded even for the busiest station.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lead,
    lit,
    to_date,
)

from spokeflow.functions.times import hour_start, iso_weekday
from spokeflow.operators.trips import filter_named_departures, to_station_events


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Count departures by station, weekday and hour, with each count's share of the station total."""
    counts = (
        filter_named_departures(trips)
        .groupBy(
            "station_name",
            iso_weekday(col("departure")).alias("weekday"),
            F.hour("departure").alias("hour_of_day"),
        )
        .agg(count("*").alias("departures"))
    )
    total = F.sum("departures").over(Window.partitionBy("station_name"))
    return counts.withColumn("share", col("departures") / total)


def hourly_flow(trips: DataFrame) -> DataFrame:
    """Count departures and returns per station and event-time hour. Supports streaming input."""
    hour = hour_start(col("moved_at")).alias("hour_start")
    return _count_departures_and_returns(
        to_station_events(trips).groupBy("station_name", hour)
    )


def daily_departures(trips: DataFrame) -> DataFrame:
    """Count departures per named station and date, omitting dates with no departures."""
    return (
        filter_named_departures(trips)
        .groupBy("station_name", to_date("departure").alias("date"))
        .agg(count("*").alias("departures"))
    )


def find_idle_periods(trips: DataFrame, min_idle_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_idle_days`` with no departures between a station's active dates."""
    next_date = lead("date").over(Window.partitionBy("station_name").orderBy("date"))
    return (
        daily_departures(trips)
        .select(
            "station_name",
            col("date").alias("last_active"),
            next_date.alias("next_active"),
        )
        .withColumn("idle_days", datediff("next_active", "last_active") - 1)
        .filter(col("idle_days") >= min_idle_days)
    )


def daily_inventory_requirements(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needed at the start of each day.

    The running balance starts at zero each day, and events with the same timestamp apply together.
    It is computed within each hour and then across hours, so no task sorts a full day of events.
    """
    day_keys = ["station_name", "date"]
    totals = [F.sum(name).alias(name) for name in ("departures", "returns")]
    net_flow = col("returns") - col("departures")

    event_counts = _count_departures_and_returns(
        to_station_events(trips).groupBy("station_name", "moved_at")
    )
    hour_window = Window.partitionBy(*day_keys, "hour").orderBy("moved_at")
    hourly_stats = (
        event_counts.withColumns(
            {"date": to_date("moved_at"), "hour": F.hour("moved_at")}
        )
        .withColumn("balance", F.sum(net_flow).over(hour_window))
        .groupBy(*day_keys, "hour")
        .agg(
            *totals, F.min("balance").alias("lowest"), F.max("balance").alias("highest")
        )
    )
    opening_balance = (
        F.sum(net_flow).over(Window.partitionBy(*day_keys).orderBy("hour")) - net_flow
    )
    return (
        hourly_stats.withColumn("opening", opening_balance)
        .groupBy(*day_keys)
        .agg(
            *totals,
            greatest(-F.min(col("opening") + col("lowest")), lit(0)).alias(
                "bikes_needed"
            ),
            greatest(F.max(col("opening") + col("highest")), lit(0)).alias(
                "docks_needed"
            ),
        )
    )


def _count_departures_and_returns(grouped: GroupedData) -> DataFrame:
    is_departure = col("departs")
    return grouped.agg(
        count_if(is_departure).alias("departures"),
        count_if(~is_departure).alias("returns"),
    )
