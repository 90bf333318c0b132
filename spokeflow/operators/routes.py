"""Route aggregations. A route is an ordered pair of departure and return stations, including self-loops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from spokeflow.functions.numbers import finite
from spokeflow.operators.trips import filter_named_routes
from spokeflow.schemas import STATION_NAMES

# A sketch keeps 2^14 hashes, at most 128 KiB, for a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
_MERGE_BUCKETS = 256


def route_flow(trips: DataFrame) -> DataFrame:
    """Build the monthly origin-destination table, including each route's trip count in the reverse direction.

    Both directions are aggregated under one key to avoid a self-join.
    """
    is_forward = col("departure_name") <= col("return_name")

    def aggregate_direction(condition: Column) -> Column:
        return struct(
            count_if(condition).alias("trips"),
            avg(when(condition, finite(col("distance")))).alias("avg_distance"),
            avg(when(condition, finite(col("duration")))).alias("avg_duration"),
        )

    def build_route(
        origin_col: str, destination_col: str, stats_col: str, reverse_col: str
    ) -> Column:
        is_loop = col(origin_col) == col(destination_col)
        reverse_trips = when(is_loop, col(f"{stats_col}.trips")).otherwise(
            col(f"{reverse_col}.trips")
        )
        return struct(
            col(origin_col).alias("departure_name"),
            col(destination_col).alias("return_name"),
            f"{stats_col}.trips",
            reverse_trips.alias("reverse_trips"),
            f"{stats_col}.avg_distance",
            f"{stats_col}.avg_duration",
        )

    station_pairs = (
        filter_named_routes(trips)
        .groupBy(
            "period",
            least(*STATION_NAMES).alias("a"),
            greatest(*STATION_NAMES).alias("b"),
        )
        .agg(
            aggregate_direction(is_forward).alias("a_to_b"),
            aggregate_direction(~is_forward).alias("b_to_a"),
        )
    )
    routes = array(
        build_route("a", "b", "a_to_b", "b_to_a"),
        build_route("b", "a", "b_to_a", "a_to_b"),
    )
    return station_pairs.select("period", inline(routes)).filter(col("trips") > 0)


def top_routes(trips: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top routes by trip count, breaking ties by name.

    The counts are exact. Trips are spread so evenly over routes that a frequent-items sketch would need
    a counter for nearly every route to bound its relative error, and would merge them in one task.
    Partial counts cost no more and merge in parallel.
    """
    counts = (
        filter_named_routes(trips)
        .groupBy(*STATION_NAMES)
        .agg(count("*").alias("trips"))
    )
    return counts.orderBy(desc("trips"), *STATION_NAMES).limit(top_n)


def monthly_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute each month's trip count and a mergeable theta sketch of its routes.

    A theta sketch keeps the smallest hashes, so duplicates and row order don't affect it. Each scan
    task builds one per month. They are merged in two stages so that no single task receives them all.
    """
    # Include the length in the hash so that the boundary between the two names is unambiguous.
    route_hash = xxhash64(octet_length("departure_name"), *STATION_NAMES)
    return (
        filter_named_routes(trips)
        .withColumn("share", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("period", "share")
        .agg(
            count("*").alias("trips"),
            theta_sketch_agg(route_hash, SKETCH_LOG_SIZE).alias("sketch"),
        )
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trips"),
            theta_union_agg("sketch", SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per month, per year and overall, using only the monthly sketches."""
    span = explode(array("period", substring("period", 1, 4), lit("all")))
    distinct_routes = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_LOG_SIZE))
    return (
        sketches.withColumn("span", span)
        .groupBy("span")
        .agg(F.sum("trips").alias("trips"), distinct_routes.alias("routes"))
    )
