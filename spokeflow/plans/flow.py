"""Queries for station flow and related metrics, computed from raw trips."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import flow, routes, stations
from spokeflow.plans import inputs
from spokeflow.scratch import create_scratch_folder
from spokeflow.sources.tables import read_table


def station_flow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and returns per station and month."""
    return flow.station_flow(inputs.load_trips(spark, data_dir))


def departure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and month."""
    return flow.departure_counts(inputs.load_trips(spark, data_dir))


def return_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns per station and departure month."""
    return flow.return_counts(inputs.load_trips(spark, data_dir))


def station_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station flow by joining separate departure and return counts."""
    return flow.join_station_counts(
        departure_counts(spark, data_dir), return_counts(spark, data_dir)
    )


def top_stations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest stations per month."""
    return flow.top_stations(station_flow_monthly(spark, data_dir))


def station_flow_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare station flow month over month and year over year, with the cumulative bike surplus."""
    return flow.with_flow_trends(station_flow_monthly(spark, data_dir))


def station_flow_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station flow from deduplicated trips, with the overcount caused by duplicates."""
    return flow.deduplicated_flow(read_table(spark, data_dir, "raw_trips"))


def cross_month_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where attributing returns to their departure month affects the counts."""
    return flow.cross_month_returns(inputs.load_trips(spark, data_dir))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's departures by weekday and hour."""
    return stations.hourly_profile(inputs.load_trips(spark, data_dir))


def station_daily_stock_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needed at the start of each day."""
    return stations.daily_inventory_requirements(inputs.load_trips(spark, data_dir))


def station_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more with no departures, which suggest closures or missing data."""
    return stations.find_idle_periods(inputs.load_trips(spark, data_dir))


def route_flow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly origin-destination table."""
    return routes.route_flow(inputs.load_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent routes, regardless of trip timestamps."""
    return routes.top_routes(read_table(spark, data_dir, "raw_trips"))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per month, per year and overall from stored monthly sketches."""
    path = f"{create_scratch_folder(spark, 'routes')}/sketches"
    sketches = routes.monthly_route_sketches(inputs.load_trips(spark, data_dir))
    sketches.write.parquet(path)
    return routes.estimate_distinct_routes(
        spark.read.schema(sketches.schema).parquet(path)
    )
