"""Graph queries over the network of stations connected by trips."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import network
from spokeflow.operators.flow import flow_by_canonical_name, station_flow
from spokeflow.plans import inputs
from spokeflow.sources.tables import read_table


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the names and IDs of each station, since renames and misspellings split its counts."""
    return network.resolve_station_identities(read_table(spark, data_dir, "raw_trips"))


def station_flow_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly station flow by canonical station name."""
    flow_df = station_flow(inputs.load_trips(spark, data_dir))
    return flow_by_canonical_name(flow_df, station_identity_groups(spark, data_dir))


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the station graph."""
    return network.station_components(read_table(spark, data_dir, "raw_trips"))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank to show where bikes accumulate in the long run."""
    return network.station_pagerank(read_table(spark, data_dir, "raw_trips"))


def ride_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical ride time from the busiest station to each reachable station."""
    return network.ride_times_from_hub(read_table(spark, data_dir, "raw_trips"))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities: service areas that most trips stay within."""
    return network.detect_station_communities(read_table(spark, data_dir, "raw_trips"))


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan nightly moves that restore each station's morning inventory, within 10% of the minimum distance."""
    return network.rebalancing_moves(read_table(spark, data_dir, "raw_trips"))
