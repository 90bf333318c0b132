"""Unit tests for the aggregation operators, using small synthetic datasets."""

from datetime import date, datetime

import pytest

from spokeflow import schemas
from spokeflow.operators import (
    daily,
    fleet,
    flow,
    monthly,
    network,
    routes,
    stations,
    trip_files,
)
from spokeflow.operators.trips import (
    classify_departures,
    clean_trips,
    get_unparsed_rows,
)
from spokeflow.sources.files import open_folder
from tests.builders import make_df, pack_files, make_trip
from tests.compare import assert_rows_equal


@pytest.fixture
def clean(spark):
    return lambda *rows: clean_trips(make_df(spark, rows))


def test_missing_departure_column_raises(spark):
    with pytest.raises(ValueError, match="departure"):
        clean_trips(spark.range(1))


def test_unparsed_rows_are_returned_with_all_columns(spark):
    rows = [
        make_trip(departure)
        for departure in ("2024-05-01", "01.05.2024", "junk", "", None)
    ]
    unparsed_df = get_unparsed_rows(
        classify_departures(make_df(spark, rows), ["dd.MM.yyyy"])
    )
    assert_rows_equal(
        unparsed_df,
        [(*rows[2], "invalid"), (*rows[3], "missing"), (*rows[4], "missing")],
    )


def test_station_flow_matches_empty_names_but_not_null_names(clean):
    trips = clean(
        make_trip(start=None, end=None),
        make_trip(start="", end=""),
        make_trip(),
        make_trip(),
        make_trip("junk"),
    )
    expected = [(None, 1, 0), (None, 0, 1), ("", 1, 1), ("A", 2, 0), ("B", 0, 2)]
    assert_rows_equal(flow.station_flow(trips).drop("period"), expected)
    assert_rows_equal(
        flow.join_station_counts(
            flow.departure_counts(trips), flow.return_counts(trips)
        ).drop("period"),
        expected,
    )


def test_returns_are_counted_in_departure_month(clean):
    trips = clean(make_trip("2024-05-31 23:50:00", return_time="2024-06-01 00:10:00"))
    assert_rows_equal(flow.return_counts(trips), [("2024-05", "B", 1)])
    assert_rows_equal(
        flow.cross_month_returns(trips),
        [("2024-05", "B", 1, 0), ("2024-06", "B", 0, 1)],
    )


def test_flow_trends_lag_by_calendar_month_not_by_row(clean):
    months = ["2023-01", "2023-12", "2023-12", "2024-01", "2024-03"]
    trends = flow.with_flow_trends(
        flow.station_flow(
            clean(*[make_trip(f"{month}-01", end=None) for month in months])
        )
    )
    assert_rows_equal(
        trends.drop("station_name", "return_count"),
        [
            ("2023-01", 1, 0, 0, -1),
            ("2023-12", 2, 0, 0, -3),
            ("2024-01", 1, 2, 1, -4),
            ("2024-03", 1, 0, 0, -5),
        ],
    )


def test_route_flow_includes_reverse_direction_counts(clean):
    trips = clean(
        make_trip(),
        make_trip(distance=3000.0),
        make_trip(start="B", end="A"),
        make_trip(end="A"),
        make_trip(start="C"),
    )
    assert_rows_equal(
        routes.route_flow(trips).drop("period", "avg_duration"),
        [
            ("A", "B", 2, 1, 2000.0),
            ("B", "A", 1, 2, 1000.0),
            ("A", "A", 1, 1, 1000.0),
            ("C", "B", 1, 0, 1000.0),
        ],
    )


def test_inventory_nets_simultaneous_events_and_accumulates_across_hours(clean):
    outbound = [
        make_trip(f"2024-05-01 {time}:00", end=None)
        for time in ("07:00", "08:10", "08:20")
    ]
    inbound = [
        make_trip(f"2024-05-01 {time}:00", None, "A")
        for time in ("08:20", "09:00", "09:30", "17:00")
    ]
    assert_rows_equal(
        stations.daily_inventory_requirements(clean(*outbound, *inbound)),
        [("A", date(2024, 5, 1), 3, 4, 2, 1)],
    )


def test_idle_period_requires_seven_idle_days(clean):
    gaps = stations.find_idle_periods(
        clean(make_trip("2024-05-01"), make_trip("2024-05-08"), make_trip("2024-05-16"))
    )
    assert_rows_equal(gaps, [("A", date(2024, 5, 8), date(2024, 5, 16), 7)])


def test_daily_averages_are_summed_by_day_of_month(spark):
    rows = [
        (date(2020, 5, 1), 2000.0, 600.0, 12.0, 10.0),
        (date(2020, 6, 1), 3000.0, 900.0, 11.5, 18.5),
        (date(2020, 6, 2), 1500.0, 450.0, 10.0, None),
    ]
    sums = daily.sums_by_day_of_month(
        make_df(spark, rows, schemas.DAILY_SERIES_SCHEMA),
        ["avg_distance", "avg_temperature"],
    )
    assert_rows_equal(sums, [(1, 2, 5000.0, 28.5), (2, 1, 1500.0, None)])


def test_moving_averages_are_weighted_by_trip_count(clean):
    readings = [("01", 100.0), ("01", 100.0), ("07", 400.0), ("08", float("inf"))]
    averages = daily.moving_averages(
        clean(
            *[
                make_trip(f"2024-05-{day}", distance=distance)
                for day, distance in readings
            ]
        )
    )
    assert_rows_equal(
        averages.select("trips", "trips_7d", "distance_7d"),
        [(2, 2, 100.0), (1, 3, 200.0), (1, 2, 400.0)],
    )


def test_peak_bikes_in_use_counts_short_overnight_and_multi_day_trips(spark):
    intervals = [
        ("01 23:00:00", "02 00:30:00"),
        ("01 23:10:01", "01 23:10:02"),
        ("01 08:00:00", "09 08:00:00"),
    ]
    intervals += [
        intervals[1],
        ("01 23:10:02", "01 23:20:00"),
        ("03 10:00:00", "03 09:00:00"),
    ]
    peaks = fleet.peak_bikes_in_use(
        make_df(
            spark,
            [
                make_trip(f"2024-05-{start}", return_time=f"2024-05-{end}")
                for start, end in intervals
            ],
        )
    )
    expected = [
        (3, datetime(2024, 5, 1, 23, 10, 1)),
        (2, datetime(2024, 5, 2)),
        (1, datetime(2024, 5, 9)),
    ]
    assert_rows_equal(peaks.drop("date"), expected)


def test_month_is_complete_when_last_trip_is_received(clean):
    received_times = [
        datetime(2024, 5, 2),
        datetime(2024, 6, 1, 3),
        datetime(2024, 6, 7),
        datetime(2024, 7, 10),
    ]
    completeness = monthly.month_completeness(
        clean(*[make_trip(received_at=time) for time in received_times])
    )
    assert_rows_equal(completeness, [("2024-05", 4, 0.5, 0.75, 0.75, 40)])


def test_cross_file_duplicates_match_on_all_columns_regardless_of_layout(
    spark, tmp_path
):
    pack_files(
        tmp_path / "in",
        {"z.csv": "departure,return_name\n2024-05-01,Törö\n2024-05-02,B\n"},
        modified=1,
    )
    newer_files = {
        "subset.csv": 'Return_Name,Departure,Note\r\n"Törö",2024-05-01T00:00:00\r\nC,junk\r\n'.encode(
            "latin-1"
        ),
        "noted.csv": "departure,return_name,note\n2024-05-01,Törö,new\n2024-05-02,B\n",
        **{f"padded {day}.csv": f"departure \n2024-05-0{day}\n" for day in (1, 2)},
    }
    files = trip_files.inspect_exports(
        open_folder(spark, pack_files(tmp_path / "in", newer_files, modified=2))
    )
    expected = [
        ("z.csv", 2, 0, False),
        ("subset.csv", 1, 1, True),
        ("noted.csv", 2, 1, False),
    ]
    assert_rows_equal(trip_files.count_cross_file_duplicates(files), expected)


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    contents = {
        "a.csv": "Id,km (a.b),name,unused\n007,1,1,\n,2,2,\n",
        "b.csv": "name,km (a.b),id\nNA,2.5,\n",
    }
    files = trip_files.inspect_exports(
        open_folder(spark, pack_files(tmp_path / "in", contents))
    )
    df = trip_files.read_with_inferred_schema(files)
    assert df.dtypes == [
        ("id", "bigint"),
        ("km (a.b)", "double"),
        ("name", "string"),
        ("unused", "string"),
    ]
    assert_rows_equal(
        df, [(7, 1.0, "1", None), (None, 2.0, "2", None), (None, 2.5, "NA", None)]
    )


def test_header_drift_counts_rows_once_for_duplicate_column_names(spark, tmp_path):
    contents = {"a.csv": "Note,NOTE\nx,y\n,y\n,\n", "b.csv": "other\n1\n"}
    files = trip_files.inspect_exports(
        open_folder(spark, pack_files(tmp_path / "in", contents))
    )
    assert_rows_equal(
        trip_files.header_drift(files),
        [("note", 1, 1, 2, 2, 2, 2), ("other", 1, 1, 1, 1, 1, 3)],
    )


def test_station_identity_is_resolved_transitively_across_names_and_ids(spark):
    id_name_pairs = [
        (7, "Old"),
        (7, "New"),
        (3, "New"),
        (3, "NEW"),
        (3, " "),
        (9, " "),
        (9, "Other"),
        (None, "Old"),
    ]
    trips = make_df(
        spark,
        [
            make_trip(start=name, departure_id=station_id, return_id=None)
            for station_id, name in id_name_pairs
        ],
    )
    assert_rows_equal(
        network.resolve_station_identities(trips).drop("uses"),
        [*[(*pair, 3, "New") for pair in id_name_pairs[:4]], (9, "Other", 9, "Other")],
    )
