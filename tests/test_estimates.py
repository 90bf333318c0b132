"""Test approximate aggregates against exact results, using enough rows that the sketches become lossy."""

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, expr

from spokeflow.operators import monthly, routes
from spokeflow.operators.trips import clean_trips
from tests.builders import make_df, make_trip
from tests.compare import assert_rows_equal


def test_distinct_route_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    trips_df = spark.range(200_000).selectExpr(
        "element_at(array('2023-12', '2024-01', '2024-02'), int(id % 3) + 1) AS period",
        "string(id % 400) AS departure_name",
        "string(pmod(hash(id), 300)) AS return_name",
    )
    spans_df = trips_df.withColumn(
        "span", expr("explode(array(period, left(period, 4), 'all'))")
    )
    exact_counts = dict(
        spans_df.groupBy("span")
        .agg(count_distinct("departure_name", "return_name"))
        .collect()
    )

    def estimate_counts(df) -> dict:
        return dict(
            routes.estimate_distinct_routes(routes.monthly_route_sketches(df))
            .drop("trips")
            .collect()
        )

    assert estimate_counts(trips_df) == pytest.approx(exact_counts, rel=0.03)
    assert estimate_counts(
        trips_df.union(trips_df.limit(50_000)).repartition(3)
    ) == estimate_counts(trips_df)


def test_distinct_route_estimates_are_exact_at_low_cardinality(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("bc", "a"),
        ("a", "a"),
        ("a", "a"),
        ("a", None),
        ("", "a"),
    ]
    trips_df = clean_trips(
        make_df(
            spark,
            [make_trip("2024-05-01", *pair) for pair in pairs]
            + [make_trip("2023-01-01", "a", "a")],
        )
    )
    assert_rows_equal(
        routes.estimate_distinct_routes(routes.monthly_route_sketches(trips_df)),
        [
            ("2024-05", 5, 4),
            ("2024", 5, 4),
            ("2023-01", 1, 1),
            ("2023", 1, 1),
            ("all", 6, 4),
        ],
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    values_by_period = {
        "2024-05": np.random.default_rng(0).lognormal(7, 1, 60_000),
        "2024-06": np.array([-1.0, 0.0, 5.0]),
    }
    rows = [
        (period, value, None)
        for period, values in values_by_period.items()
        for value in values.tolist()
    ]
    rows += [
        ("2024-06", invalid_value, invalid_value)
        for invalid_value in (None, float("nan"), float("inf"))
    ]
    trips_df = make_df(
        spark, rows, "period STRING, distance DOUBLE, speed DOUBLE"
    ).repartition(8)

    quantiles = monthly.measure_quantiles(trips_df, ["distance", "speed"]).collect()
    assert sorted(row[:3] for row in quantiles) == [
        (period, "distance", p) for period in values_by_period for p in (50, 90, 99)
    ]
    for period, _, percentile, value_count, estimate in quantiles:
        values = values_by_period[period]
        assert value_count == len(values) and estimate in values
        assert (values < estimate).mean() <= (percentile + 0.5) / 100
        assert (values <= estimate).mean() >= (percentile - 0.5) / 100
