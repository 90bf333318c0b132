"""Station flow: departure and return counts per station.

Unless noted otherwise, a return is attributed to the month in which its trip departed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from spokeflow.functions.names import is_non_empty_name, fill_null_name
from spokeflow.functions.times import period_to_month_index, month_period
from spokeflow.operators.trips import (
    clean_trips,
    deduplicate_with_counts,
    with_return_time,
)
from spokeflow.schemas import COUNTS, STATION_NAMES


def station_flow(trips: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Count departures and returns per station within each ``by`` group. Supports streaming.

    Null names never match, so they produce separate rows for departures and returns, as in
    :func:`join_station_counts`. This version needs one scan and one shuffle, of partial counts only.
    """
    is_departure = col("departs")
    unnamed_role = when(col("station_name").isNull(), is_departure).alias(
        "unnamed_role"
    )
    return (
        explode_trip_endpoints(trips, by)
        .groupBy(*by, "station_name", unnamed_role)
        .agg(
            count_if(is_departure).alias("departure_count"),
            count_if(~is_departure).alias("return_count"),
        )
        .drop("unnamed_role")
    )


def explode_trip_endpoints(trips: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each trip into a departure row and a return row, with ``station_name`` and a ``departs`` flag."""
    endpoints = [
        struct(col(name).alias("station_name"), lit(is_departure).alias("departs"))
        for name, is_departure in zip(STATION_NAMES, (True, False))
    ]
    return trips.select(*keep, inline(array(*endpoints)))


def fill_null_station_names(trips: DataFrame) -> DataFrame:
    """Replace null station names with the placeholder used in the keyed table."""
    return trips.withColumns(
        {name: fill_null_name(col(name)) for name in STATION_NAMES}
    )


def departure_counts(trips: DataFrame) -> DataFrame:
    """Count trips per month and departure station. Null names form their own group."""
    return _count_by_station(trips, "departure_name", "departure_count")


def return_counts(trips: DataFrame) -> DataFrame:
    """Count trips per month and return station. Null names form their own group."""
    return _count_by_station(trips, "return_name", "return_count")


def join_station_counts(departures: DataFrame, returns: DataFrame) -> DataFrame:
    """Build station flow with a full outer join of departure and return counts, filling missing counts with 0."""
    return departures.join(returns, ["period", "station_name"], "full").fillna(
        0, list(COUNTS)
    )


def top_stations(flow: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top named stations by departures plus returns, breaking ties by name."""
    traffic = col("departure_count") + col("return_count")
    rank_window = Window.partitionBy("period").orderBy(traffic.desc(), "station_name")
    # Spark pushes the row_number limit down into each task, so it never shuffles a whole month.
    return (
        filter_named_stations(flow)
        .select(
            "period",
            row_number().over(rank_window).alias("place"),
            "station_name",
            *COUNTS,
        )
        .filter(col("place") <= top_n)
    )


def with_flow_trends(flow: DataFrame) -> DataFrame:
    """Add each named station's departures one month and one year earlier, and its cumulative net flow."""
    station_window = Window.partitionBy("station_name").orderBy("month_no")

    def lagged_departures(months: int) -> Column:
        lag_window = station_window.rangeBetween(-months, -months)
        return coalesce(F.sum("departure_count").over(lag_window), lit(0))

    net_flow = col("return_count") - col("departure_count")
    return (
        filter_named_stations(flow)
        .withColumn("month_no", period_to_month_index(col("period")))
        .select(
            *flow.columns,
            lagged_departures(1).alias("previous_month_departures"),
            lagged_departures(12).alias("previous_year_departures"),
            F.sum(net_flow).over(station_window).alias("cumulative_net_flow"),
        )
    )


def deduplicated_flow(raw_trips: DataFrame) -> DataFrame:
    """Compute monthly flow from deduplicated trips, along with the number of duplicates removed."""
    is_departure = col("departs")
    duplicate_count = col("copies") - 1
    trips = fill_null_station_names(clean_trips(deduplicate_with_counts(raw_trips)))
    return (
        explode_trip_endpoints(trips, ["period", "copies"])
        .groupBy("period", "station_name")
        .agg(
            count_if(is_departure).alias("departure_count"),
            count_if(~is_departure).alias("return_count"),
            F.sum(when(is_departure, duplicate_count).otherwise(0)).alias(
                "departures_removed"
            ),
            F.sum(when(~is_departure, duplicate_count).otherwise(0)).alias(
                "returns_removed"
            ),
        )
    )


def flow_by_canonical_name(flow: DataFrame, identities: DataFrame) -> DataFrame:
    """Aggregate monthly flow by canonical station name. ``names`` counts the names used that month.

    ``identities`` maps ``station_name`` to ``main_name``. Unmapped names are left unchanged.
    """
    canonical_names = identities.select("station_name", "main_name").distinct()
    return (
        filter_named_stations(flow)
        .join(canonical_names, "station_name", "left")
        .groupBy("period", coalesce("main_name", "station_name").alias("station_name"))
        .agg(
            *[F.sum(count_col).alias(count_col) for count_col in COUNTS],
            count("*").alias("names"),
        )
    )


def cross_month_returns(trips: DataFrame) -> DataFrame:
    """Find stations and months whose return count differs when attributed by departure time versus return time."""
    returns = with_return_time(trips.filter(is_non_empty_name(col("return_name"))))
    attributions = array(
        struct(col("period"), lit(True).alias("by_departure")),
        struct(
            month_period(col("returned_at")).alias("period"),
            lit(False).alias("by_departure"),
        ),
    )
    return (
        returns.filter(col("returned_at").isNotNull())
        .select(col("return_name").alias("station_name"), inline(attributions))
        .groupBy("period", "station_name")
        .agg(
            count_if("by_departure").alias("by_departure_month"),
            count_if(~col("by_departure")).alias("by_return_month"),
        )
        .filter(col("by_departure_month") != col("by_return_month"))
    )


def filter_named_stations(df: DataFrame) -> DataFrame:
    """Keep rows whose ``station_name`` is neither null nor empty."""
    return df.filter(is_non_empty_name(col("station_name")))


def _count_by_station(trips: DataFrame, name_col: str, count_col: str) -> DataFrame:
    return trips.groupBy("period", col(name_col).alias("station_name")).agg(
        count("*").alias(count_col)
    )
