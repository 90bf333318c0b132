"""Test the models on held-out sample trips and on synthetic trips with known ground truth."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from spokeflow.models import duration, forecast, usage_clusters
from spokeflow.models.duration import DurationModel
from spokeflow.models.unusual_days import detect_station_anomalies
from spokeflow.operators.stations import daily_departures
from spokeflow.operators.trips import clean_trips
from spokeflow.plans import inputs, models
from tests.builders import make_df, make_trip
from tests.compare import assert_rows_equal, sorted_rows

START_DATE = date(2024, 9, 2)
DAILY_SCHEMA = "station_name STRING, date DATE, departures BIGINT"


@pytest.fixture(params=["small_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_duration_model_beats_median_baseline(spark, data_dir):
    train_df = duration.filter_measured_trips(
        inputs.load_trips(spark, data_dir)
    ).filter("period < '2024-07'")
    median = train_df.agg(F.median("duration")).first()[0]
    predictions_df = models.trip_duration_model(spark, data_dir).select(
        "duration", "predicted_duration"
    )
    actual, predicted = np.array(predictions_df.collect()).T
    assert np.abs(actual - predicted).mean() < 0.55 * np.abs(actual - median).mean()


def test_saved_duration_model_scores_unseen_trips_and_is_reproducible(spark, tmp_path):
    history = [
        make_trip(start=station, distance=metres, duration=metres * pace)
        for station, pace in [("Flat", 0.25), ("Hill", 0.35)]
        for metres in np.linspace(500, 5000, 400).tolist()
    ]
    train_df = clean_trips(
        make_df(
            spark, [*history, make_trip(duration=9e5), make_trip(distance=float("nan"))]
        )
    )
    DurationModel.train(train_df).save(str(tmp_path))
    edge_cases = [
        make_trip(start=None, end="New", temperature=None),
        make_trip(distance=1e300),
        make_trip(distance=1e-300),
    ]
    test_df = clean_trips(
        make_df(
            spark,
            [
                make_trip(start="Flat", duration=1.0),
                make_trip(start="Hill", duration=1.0),
                *edge_cases,
            ],
        )
    )

    scored_df = (
        DurationModel.load(spark, str(tmp_path))
        .predict(test_df)
        .select("departure_name", "predicted_duration")
    )
    assert (
        all(0 < seconds < math.inf for _, seconds in scored_df.collect())
        and scored_df.count() == 5
    )
    duration_by_station = dict(scored_df.collect())
    assert (duration_by_station["Flat"], duration_by_station["Hill"]) == pytest.approx(
        (250, 350), rel=0.03
    )
    rescored_df = (
        DurationModel.train(train_df.repartition(5))
        .predict(test_df)
        .select(*scored_df.columns)
    )
    assert sorted_rows(rescored_df) == sorted_rows(scored_df)


def test_forecast_beats_both_baselines(spark, data_dir):
    backtest_df = models.station_demand_forecast(spark, data_dir)
    daily_df = daily_departures(inputs.load_trips(spark, data_dir))
    counts = {
        (name, (day - START_DATE).days): departures
        for name, day, departures in daily_df.collect()
    }
    stations = sorted({name for name, day in counts if -56 <= day < 0})
    rows = sorted(backtest_df.collect())
    assert [row[:3] for row in rows] == [
        (name, START_DATE + timedelta(day), counts.get((name, day), 0))
        for name in stations
        for day in range(14)
    ]

    actual, predicted = np.array([row[2:] for row in rows]).T.reshape(2, -1, 14)
    last_week = np.array(
        [[counts.get((name, day % 7 - 7), 0) for day in range(14)] for name in stations]
    )
    predictions = {
        "model": predicted,
        "last_week": last_week,
        "overall_mean": last_week.mean(),
    }
    rmse = {
        name: np.sqrt(((prediction - actual) ** 2).mean(axis=1)).mean()
        for name, prediction in predictions.items()
    }
    assert rmse["model"] < min(rmse["last_week"], rmse["overall_mean"])
    assert (predicted >= 0).all() and 0.5 < predicted.sum() / last_week.sum() < 2
    assert forecast.evaluate(backtest_df, daily_df, START_DATE) == pytest.approx(rmse)


def test_forecast_handles_openings_and_closures_without_data_leakage(spark):
    active_days = {
        "steady": range(-90, 0),
        "new": range(-20, 0),
        "closed": range(-90, -10),
        "long gone": range(-90, -56),
    }
    past_rows = [
        (name, START_DATE + timedelta(day), 5000)
        for name, days in active_days.items()
        for day in days
    ]
    future_rows = [("steady", START_DATE, 10**6), ("unborn", START_DATE, 10)]

    forecast_df = forecast.forecast_departures(
        make_df(spark, past_rows, DAILY_SCHEMA), START_DATE
    )
    means = dict(forecast_df.groupBy("station_name").avg("forecast").collect())
    assert means == pytest.approx({"steady": 5000, "new": 5000, "closed": 0}, abs=100)
    with_future_df = forecast.forecast_departures(
        make_df(spark, past_rows + future_rows, DAILY_SCHEMA).repartition(5), START_DATE
    )
    assert sorted_rows(with_future_df) == sorted_rows(forecast_df)


@pytest.mark.parametrize(
    ("days_ago", "expected"), [(10, 11), (370, 10), (3, 10**6 / 7 / 2.5)]
)
def test_forecast_is_robust_to_duplicate_spikes_within_bounds_set_by_last_week(
    spark, days_ago, expected
):
    rows = [
        ("A", START_DATE - timedelta(day), 10**6 if day == days_ago else 10)
        for day in range(1, 500)
    ]
    forecast_df = forecast.forecast_departures(
        make_df(spark, rows, DAILY_SCHEMA), START_DATE
    )
    assert forecast_df.agg(avg("forecast")).first()[0] == pytest.approx(
        expected, rel=0.1
    )


def best_k_means_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(50):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_clustering_cost_is_close_to_k_means_with_restarts(spark, medium_data):
    shares_df = usage_clusters.hourly_departure_shares(
        inputs.load_trips(spark, medium_data)
    )
    clusters = usage_clusters.cluster_stations(shares_df)

    points = np.array([row.profile for row in sorted(shares_df.collect())])
    labels, distances = map(
        np.array, zip(*[row[2:] for row in sorted(clusters.stations.collect())])
    )
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert np.array(
        [profile for _, profile in sorted(clusters.profiles.collect())]
    ) == pytest.approx(centroids)
    assert distances == pytest.approx(((points - centroids[labels]) ** 2).sum(axis=1))
    assert distances.sum() <= 1.1 * best_k_means_cost(points)
    refit_clusters = usage_clusters.cluster_stations(shares_df.repartition(5))
    assert sorted_rows(refit_clusters.stations) == sorted_rows(clusters.stations)


def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    usage = [
        ("a", "08", 20),
        ("b", "17", 20),
        ("c", "08", 40),
        ("rare", "12", 19),
        (None, "12", 20),
        ("", "12", 20),
    ]
    rows = [
        make_trip(f"2024-05-01 {hour}:00:00", name)
        for name, hour, trip_count in usage
        for _ in range(trip_count)
    ]
    clusters = usage_clusters.cluster_stations(
        usage_clusters.hourly_departure_shares(clean_trips(make_df(spark, rows)))
    )
    assert_rows_equal(
        clusters.stations, [("a", 20, 0, 0.0), ("b", 20, 1, 0.0), ("c", 40, 0, 0.0)]
    )


def test_detects_injected_anomalies_without_flagging_weather_effects(spark):
    rng = np.random.default_rng(0)
    first_date = date(2024, 3, 1)
    anomaly_factors = {("s0", 30): 4, ("s1", 60): 0} | {
        (f"s{station}", 90): 0 for station in range(6)
    }
    rows = [make_trip("1970-01-01", "s0", "s0"), make_trip("2024-03-05", "brief", None)]
    for day in range(120):
        trip_date = first_date + timedelta(day)
        temperature = float(rng.normal(12, 7))
        baseline_rate = (
            40
            * math.exp(0.07 * (temperature - 12))
            * (0.5 if trip_date.weekday() >= 5 else 1)
        )
        for name in (f"s{station}" for station in range(6)):
            count = rng.poisson(baseline_rate * anomaly_factors.get((name, day), 1))
            rows += [
                make_trip(str(trip_date), name, None, temperature=temperature)
            ] * count
        rows += [make_trip(str(trip_date), "quiet", None, temperature=temperature)] * (
            0 if 40 <= day < 55 else 2
        )

    anomalies = detect_station_anomalies(clean_trips(make_df(spark, rows))).collect()
    assert {
        (row.station_name, (row.date - first_date).days): row.suggests
        for row in anomalies
    } == {
        ("s0", 30): "event",
        ("s1", 60): "outage",
        **{("quiet", day): "outage" for day in range(40, 55)},
        **{(f"s{station}", 90): "lost_data" for station in range(6)},
    }


def test_anomaly_detection_handles_long_gaps_trailing_inactivity_new_stations_and_late_returns(
    spark,
):
    first_date = date(2024, 3, 1)
    rows = [make_trip("1970-01-01"), make_trip("1970-01-02"), make_trip("2030-01-01")]
    for day in (*range(40), *range(60, 150)):
        new_station_departures = {145: 3, 146: 3, 147: 60, 148: 3, 149: 3}.get(day, 0)
        counts = {
            "a": 30,
            "b": 30,
            "closing": 8 * (day < 120),
            "young": new_station_departures,
        }
        rows += [
            make_trip(str(first_date + timedelta(day)), name, None)
            for name, count in counts.items()
            for _ in range(count)
        ]
        rows += [make_trip(str(first_date + timedelta(day)), None, None)] * 300
        rows += [
            make_trip(
                str(first_date + timedelta(day)),
                None,
                "b",
                return_time=str(first_date + timedelta(100)),
            )
        ] * (day < 100)

    anomalies = detect_station_anomalies(clean_trips(make_df(spark, rows))).collect()
    flagged = {
        (row.station_name, (row.date - first_date).days): row.suggests
        for row in anomalies
    }
    assert flagged["young", 147] == "event"
    assert {
        key: anomaly_type for key, anomaly_type in flagged.items() if key[0] != "young"
    } == {
        **{
            (name, day): "lost_data"
            for name in ("a", "b", "closing")
            for day in range(40, 60)
        },
        **{("closing", day): "outage" for day in range(120, 150)},
        ("b", 100): "event",
    }
