"""Graph analysis with stations as nodes and trips as edges, regardless of trip timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    min_by,
    struct,
    to_date,
    trim,
)

from spokeflow.functions.numbers import is_positive
from spokeflow.graph.communities import communities
from spokeflow.graph.components import connected_components, to_undirected_edges
from spokeflow.graph.transport import compute_min_cost_flows
from spokeflow.graph.walks import page_rank, shortest_paths
from spokeflow.operators.medians import lower_medians
from spokeflow.operators.trips import clean_trips
from spokeflow.scratch import materialize


def station_components(trips: DataFrame) -> DataFrame:
    """Label each station id with its connected component in the trip graph."""
    edges = trips.select(
        coalesce("departure_id", "return_id").alias("source"),
        coalesce("return_id", "departure_id").alias("target"),
    )
    return connected_components(edges.dropna()).toDF(
        "station_id", "network_id", "network_size"
    )


def resolve_station_identities(trips: DataFrame) -> DataFrame:
    """Group the (id, name) pairs that refer to the same station and assign each group a canonical name."""
    endpoints = array(
        *[
            struct(
                col(f"{end}_id").alias("station_id"),
                col(f"{end}_name").alias("station_name"),
            )
            for end in ("departure", "return")
        ]
    )
    id_name_pairs = materialize(
        trips.select(inline(endpoints))
        .filter(col("station_id").isNotNull() & (trim("station_name") != ""))
        .groupBy("station_id", "station_name")
        .agg(count("*").alias("uses"))
    )
    # Linking each id to the minimum id for its name connects all ids of a name without generating every pair.
    min_ids = id_name_pairs.groupBy("station_name").agg(
        F.min("station_id").alias("target")
    )
    edges = id_name_pairs.join(min_ids, "station_name").withColumnRenamed(
        "station_id", "source"
    )
    components = connected_components(edges).select(
        col("node").alias("station_id"), "group_id"
    )
    labeled_pairs = id_name_pairs.join(components, "station_id")
    canonical_names = (
        labeled_pairs.groupBy("group_id", "station_name")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("group_id")
        .agg(
            min_by("station_name", struct(-col("uses"), "station_name")).alias(
                "main_name"
            )
        )
    )
    return labeled_pairs.join(canonical_names, "group_id").select(
        *id_name_pairs.columns, "group_id", "main_name"
    )


def station_pagerank(trips: DataFrame) -> DataFrame:
    """Compute station PageRank weighted by trip count, which indicates where bikes accumulate in the long run."""
    return page_rank(_weighted_edges(trips)).withColumnRenamed("node", "station_id")


def detect_station_communities(trips: DataFrame) -> DataFrame:
    """Assign each station id to a community of stations whose trips mostly stay within that community."""
    edges = _weighted_edges(trips.filter(col("departure_id") != col("return_id")))
    return (
        communities(edges).select("node", "group_id").toDF("station_id", "community_id")
    )


def ride_times_from_hub(trips: DataFrame) -> DataFrame:
    """Compute shortest-path times from the busiest station to each reachable one, using median ride durations."""
    departures = trips.select(col("departure_id").alias("node")).dropna()
    hub = departures.groupBy("node").count().orderBy(desc("count"), "node").limit(1)
    rides = _trip_edges(trips).filter(
        (col("source") != col("target")) & is_positive(col("duration"))
    )
    edges = lower_medians(
        rides.withColumnRenamed("duration", "weight"), ["source", "target"], "weight"
    )
    return shortest_paths(edges, hub).toDF("station_id", "ride_seconds")


def rebalancing_moves(trips: DataFrame, factor: float = 1.1) -> DataFrame:
    """Compute the moves that rebalance each date's trips, within ``factor`` times the minimum total distance.

    Moves follow edges: station pairs with a measured ride between them, weighted by the lower median ride distance.
    Every trip along an edge moves one bike on its departure date, if that date is valid. Trips are not deduplicated.
    """
    measured_rides = _trip_edges(trips).filter(
        (col("source") != col("target")) & is_positive(col("distance"))
    )
    undirected_rides = to_undirected_edges(
        measured_rides, "distance"
    ).withColumnRenamed("distance", "length")
    edges = lower_medians(undirected_rides, ["source", "target"], "length")
    reversed_trips = clean_trips(trips).select(
        to_date("departure"), "return_id", "departure_id"
    )
    moves = compute_min_cost_flows(
        edges, reversed_trips.toDF("case", "source", "target").dropna(), factor
    )
    return moves.toDF("date", "from_id", "to_id", "bikes", "link_length")


def _trip_edges(trips: DataFrame) -> DataFrame:
    edges = trips.withColumnsRenamed({"departure_id": "source", "return_id": "target"})
    return edges.filter(col("source").isNotNull() & col("target").isNotNull())


def _weighted_edges(trips: DataFrame) -> DataFrame:
    return (
        _trip_edges(trips).groupBy("source", "target").agg(count("*").alias("weight"))
    )
