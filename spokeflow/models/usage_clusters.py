"""Cluster stations by hourly departure profile using k-means.

All restarts run together, with one aggregation over all stations per step, and the lowest-cost fit is kept.
Sampling is hash-based, so unlike per-partition random sampling it produces the same clusters on every run.
"""

import json
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    inline,
    lit,
    log,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from spokeflow.frames import with_columns_evaluated_once
from spokeflow.operators.trips import filter_named_departures
from spokeflow.scratch import materialize

HOURS = 24
NUM_RESTARTS = 20
# Convergence tolerance: stop when an iteration reduces the total squared distance by less than this fraction.
_MIN_IMPROVEMENT = 1e-3


@dataclass(frozen=True)
class UsageClusters:
    """Clustering result: a ``cluster_no`` per station and a ``mean_profile`` per cluster."""

    stations: DataFrame
    profiles: DataFrame


@dataclass(frozen=True)
class _KMeansFit:
    """Centroids, cluster means ordered by minimum station name, and the within-cluster sum of squares."""

    centres: list[np.ndarray]
    means: dict[int, np.ndarray]
    cost: float


def hourly_departure_shares(trips: DataFrame, min_departures: int = 20) -> DataFrame:
    """Compute the ``profile`` (share of departures by hour) of each station with at least ``min_departures``."""
    counts_df = (
        filter_named_departures(trips)
        .groupBy("station_name", F.hour("departure").alias("hour"))
        .count()
        .groupBy("station_name")
        .agg(
            F.sum("count").alias("departures"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .filter(col("departures") >= min_departures)
    )

    def compute_share(hour: Column) -> Column:
        return coalesce(try_element_at("by_hour", hour), lit(0)) / col("departures")

    profile = transform(sequence(lit(0), lit(HOURS - 1)), compute_share)
    return counts_df.select("station_name", "departures", profile.alias("profile"))


def cluster_stations(shares_df: DataFrame, num_clusters: int = 4) -> UsageClusters:
    """Group stations into non-empty clusters, numbered in order of their minimum station name."""
    shares_df = materialize(shares_df)
    fits = _run_lloyd_iterations(shares_df, _init_centroids(shares_df, num_clusters))
    best_fit = min(
        fits, key=lambda fit: fit.cost, default=_KMeansFit([np.zeros(HOURS)], {}, 0)
    )
    centroids = array(*map(lit, best_fit.centres))
    means = best_fit.means
    # ``means`` is ordered by cluster number, so a centroid's position in it gives that number.
    cluster_no = (
        array_position(
            lit(np.array(list(means), np.int32)), _nearest_centroid(centroids)
        ).cast("int")
        - 1
    )
    mean_profiles = array(*map(lit, means.values())).cast("array<array<double>>")
    stations = shares_df.withColumn("cluster_no", cluster_no).withColumn(
        "squared_distance", _squared_distance(get(mean_profiles, col("cluster_no")))
    )
    profiles = shares_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(mean_profiles).alias("cluster_no", "mean_profile")
    )
    return UsageClusters(stations.drop("profile"), profiles)


def _init_centroids(
    shares_df: DataFrame, num_clusters: int
) -> dict[int, list[np.ndarray]]:
    """Choose distinct centroids for each restart with k-means++, sampling in proportion to squared distance."""
    centroids_by_restart = {restart: [] for restart in range(NUM_RESTARTS)}
    for centroid_index in range(num_clusters):
        uniform = (
            shiftrightunsigned(
                xxhash64("station_name", "start", lit(centroid_index)), 12
            )
            + 0.5
        ) / 2**52
        sampling_weight = coalesce(
            array_min(_centroid_distances(col("centres"))), lit(1.0)
        )
        candidates = with_columns_evaluated_once(
            _expand_by_restart(shares_df, centroids_by_restart), odds=sampling_weight
        ).filter(col("odds") > 0)
        sampled_profile = min_by(
            "profile", struct(-log(uniform) / col("odds"), "station_name")
        )
        for restart, profile in (
            candidates.groupBy("start").agg(sampled_profile).collect()
        ):
            centroids_by_restart[restart].append(np.array(profile))
    return centroids_by_restart


def _run_lloyd_iterations(
    shares_df: DataFrame, centroids_by_restart: dict[int, list[np.ndarray]]
) -> list[_KMeansFit]:
    """Run Lloyd's algorithm for all restarts at once.

    A restart stops and keeps its previous fit when an iteration improves too little or empties a cluster.
    """
    fits = active_fits = _assign_clusters(shares_df, centroids_by_restart)
    while active_fits:
        updated_fits = _assign_clusters(
            shares_df,
            {restart: list(fit.means.values()) for restart, fit in active_fits.items()},
        )
        active_fits = {
            restart: fit
            for restart, fit in updated_fits.items()
            if len(fit.means) == len(fit.centres)
            and fit.cost < fits[restart].cost * (1 - _MIN_IMPROVEMENT)
        }
        fits = fits | active_fits
    return [fits[restart] for restart in sorted(fits)]


def _assign_clusters(
    shares_df: DataFrame, centroids_by_restart: dict[int, list[np.ndarray]]
) -> dict[int, _KMeansFit]:
    """Assign each station to its nearest centroid in every restart, collecting one row per centroid."""
    # Use decimals so the sums do not depend on row order.
    sums_sql = ", ".join(
        f"double(sum(profile[{hour}]::DECIMAL(18, 16)))" for hour in range(HOURS)
    )
    squared_norm = _squared_distance(lit(np.zeros(HOURS))).cast("decimal(18, 16)")
    expanded_df = _expand_by_restart(
        shares_df.withColumn("squares", squared_norm), centroids_by_restart
    )
    cluster_stats = expanded_df.groupBy(
        "start", _nearest_centroid(col("centres")).alias("centre")
    ).agg(
        F.min("station_name").alias("least_name"),
        count("*").alias("members"),
        expr(f"array({sums_sql})").alias("sums"),
        F.sum("squares").cast("double").alias("squares"),
    )
    means = defaultdict(dict)
    costs = defaultdict(float)
    for row in sorted(cluster_stats.collect(), key=lambda row: row.least_name):
        mean = means[row.start][row.centre] = np.array(row.sums) / row.members
        costs[row.start] += max(row.squares - row.members * mean @ mean, 0)
    return {
        restart: _KMeansFit(
            centroids_by_restart[restart], means[restart], costs[restart]
        )
        for restart in means
    }


def _expand_by_restart(
    shares_df: DataFrame, centroids_by_restart: dict[int, list[np.ndarray]]
) -> DataFrame:
    """Explode each station into one row per restart, with the restart ID in ``start`` and centroids in ``centres``."""
    records = [
        {"start": restart, "centres": np.array(centroids).tolist()}
        for restart, centroids in centroids_by_restart.items()
    ]
    restarts_array = from_json(
        lit(json.dumps(records)),
        "ARRAY<STRUCT<start: INT, centres: ARRAY<ARRAY<DOUBLE>>>>",
    )
    return shares_df.select("*", inline(restarts_array))


def _nearest_centroid(centroids: Column) -> Column:
    indexed_distances = transform(
        centroids,
        lambda centre, index: struct(_squared_distance(centre), index.alias("number")),
    )
    return array_min(indexed_distances)["number"]


def _centroid_distances(centroids: Column) -> Column:
    return transform(centroids, _squared_distance)


def _squared_distance(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
