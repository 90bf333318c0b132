"""Tests for catalog queries against hand-computed results, covering ties, nulls, statuses and boundary values."""

from datetime import date, datetime, timedelta

import pytest

from spokeflow.plans.catalog import all_queries
from spokeflow.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    METRICS_HEADER,
    append_parquet,
    as_bytes,
    entry,
    make_notification_record,
    make_records_payload,
    make_queue_record,
    make_trip,
)
from tests.compare import assert_rows_equal

NOON = datetime(2024, 6, 1, 12)
SECOND = timedelta(seconds=1)
NAN = float("nan")
TRIP_HEADER = "departure,departure_name,return_name\n"


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, **tables: list[tuple]):
        for table, rows in tables.items():
            append_parquet(tmp_path / f"{table}.parquet", rows, TABLE_SCHEMAS[table])
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def files(contents: dict, *bucket: str, modified: datetime = NOON) -> list[tuple]:
    return [
        (*bucket, name, modified, as_bytes(content))
        for name, content in contents.items()
    ]


def test_union_by_name(query):
    contents = {
        "a.csv": "Return_Name,Departure,Note\nB,x,n\nB,x\n",
        "b.csv": "departure ,z\ny,1\n",
    }
    result_df = query("union_by_name", trip_files=files(contents)).select(
        "departure", "return_name", "extra"
    )
    assert_rows_equal(
        result_df,
        [
            ("x", "B", '{"note":"n"}'),
            ("x", "B", None),
            (None, None, '{"departure ":"y","z":"1"}'),
        ],
    )


def test_raw_file_report(query):
    statuses = {
        "a.CSV": "not_listed",
        ".a.csv": "not_listed",
        "x/a.csv": "not_listed",
        "blank.csv": "no_header",
    }
    contents = dict.fromkeys(statuses, "\n") | {
        "long.csv": "a\n1,2",
        "padded.csv": "departure \n2024-05-01",
    }
    contents["latin.csv"] = "Departure,ö\n2024-05-01\n\n2024-02-30,x\n".encode(
        "latin-1"
    )
    expected = [
        (name, status, None, None, None)
        for name, status in (statuses | {"long.csv": "long_row"}).items()
    ]
    expected += [
        ("padded.csv", "loaded", "utf-8", 1, 0),
        ("latin.csv", "loaded", "latin-1", 2, 1),
    ]
    assert_rows_equal(query("raw_file_report", trip_files=files(contents)), expected)


def test_validate_month_files(query):
    cases = {
        "2024-01.tmp": ("", "not_csv", None, None),
        "2024-02.csv": (b"\xff", "unreadable", None, None),
        "2024-03.csv": (TRIP_HEADER.title(), "missing_columns", None, None),
        "2024-13.csv": (TRIP_HEADER, "bad_name", None, None),
        "2024-04.csv": (TRIP_HEADER, "no_rows", 0, 0),
        "2024-05.csv": (
            TRIP_HEADER + "2024-05-31\n2024-06-01\njunk",
            "stray_rows",
            3,
            2,
        ),
        "2024-06.csv": (TRIP_HEADER + "2024-06-30T23:59:59-05:00", "ok", 1, 0),
    }
    month_files = files({name: case[0] for name, case in cases.items()}, "b")
    assert_rows_equal(
        query("validate_month_files", month_files=month_files),
        [("b", name, *case[1:]) for name, case in cases.items()],
    )


def test_metrics_balance_audit(query):
    contents = {
        "metrics/a": METRICS_HEADER + "A,2,0\n,0,2\nB,3.0,9\nC,1",
        "metrics/b": "return_count\n4",
        "metrics/bad": "",
    }
    contents |= {"metrics/c": METRICS_HEADER, "Metrics/d": METRICS_HEADER}
    expected = [
        ("metrics/a", 4, 2, 2, 2, True),
        ("metrics/b", 1, 0, 0, 4, False),
        ("metrics/c", 0, 0, 0, 0, True),
    ]
    assert_rows_equal(
        query("metrics_balance_audit", bucket_objects=files(contents, "b")).drop(
            "bucket"
        ),
        expected,
    )


def test_months_awaiting_metrics(query):
    objects = files(
        {f"raw/{name}.csv": "a\n1\n1" for name in ("1", "2", "3", "x/5")}
        | {"raw/4.csv": ""},
        "b",
    )
    objects += files({"metrics/metrics_1.csv": "a"}, "other") + files(
        {"metrics/metrics_4.csv": "a"}, "b"
    )
    objects += files(
        {"metrics/metrics_2.csv": "", "metrics/metrics_3.csv": "a"},
        "b",
        modified=NOON - SECOND,
    )
    assert_rows_equal(
        query("months_awaiting_metrics", bucket_objects=objects).drop(
            "bucket", "metrics_key"
        ),
        [
            ("raw/1.csv", "missing", 2),
            ("raw/2.csv", "unreadable", 2),
            ("raw/3.csv", "stale", 2),
            ("raw/4.csv", "current", None),
        ],
    )


def test_metrics_delivery_audit(query):
    early, late = NOON - SECOND, NOON + 1.9 * SECOND
    deliveries = [
        (
            1,
            early,
            make_records_payload(
                entry("metrics/old"), entry("metrics/a+b"), entry("raw/x")
            ),
        ),
        (2, late, make_records_payload(entry("metrics/a%20b"), entry("metrics/gone"))),
        (3, NOON, make_records_payload(entry("metrics/prompt"))),
    ]
    objects = files(
        {f"metrics/{name}": "" for name in ("old", "a b", "prompt", "unheard")}, "b"
    )
    assert_rows_equal(
        query(
            "metrics_delivery_audit", bucket_objects=objects, handler_events=deliveries
        ).drop("bucket"),
        [
            ("metrics/old", 1, early, "outdated", None),
            ("metrics/a b", 2, late, "announced", 1),
            ("metrics/prompt", 1, NOON, "announced", 0),
            ("metrics/gone", 1, late, "no_object", None),
            ("metrics/unheard", 0, None, "never_announced", None),
        ],
    )


def test_reconcile_store_with_files(query):
    objects = files(
        {"metrics/metrics_m.csv": METRICS_HEADER + "A,9,9\nB,1,0\n,1,1"}, "a"
    )
    objects += files({"metrics/metrics_m.csv": METRICS_HEADER + "A,1,1\nA,1,1"}, "b")
    stored_metrics = [
        ("m", f"STATION_STATS_{name}", "x", *counts)
        for name, *counts in [("A", 2, 2), ("B", 1, None), ("C", 0, 0)]
    ]
    assert_rows_equal(
        query(
            "reconcile_store_with_files",
            bucket_objects=objects,
            stored_metrics=stored_metrics,
        ).drop("date"),
        [
            ("STATION_STATS_B", "differs", 1, 0, 1, None),
            ("STATION_STATS_C", "no_file", None, None, 0, 0),
            ("STATION_STATS_unknown", "not_stored", 1, 1, None, None),
        ],
    )


def test_distinct_months(query):
    trips = [
        make_trip("2024-05-01"),
        make_trip("2024-05-01"),
        make_trip("2024-05-31T23:59:59.5-08:00"),
        make_trip("1970-01-01"),
        make_trip("x"),
    ]
    may_bounds = (datetime(2024, 5, 1), datetime(2024, 5, 31, 23, 59, 59, 500_000))
    epoch = datetime(1970, 1, 1)
    assert_rows_equal(
        query("distinct_months", raw_trips=trips),
        [("2024-05", 3, 2, *may_bounds), ("1970-01", 1, 1, epoch, epoch)],
    )


def test_trip_quality_profile(query):
    two_days_later = datetime(2024, 5, 3, 8)
    trips = [
        make_trip(distance=NAN, received_at=two_days_later),
        make_trip(distance=NAN, received_at=two_days_later + SECOND),
    ]
    trips += [
        make_trip(start=" ", return_time="2024-05-01 07:59:59"),
        make_trip(end="", duration=0.0),
        make_trip(None),
    ]
    assert_rows_equal(
        query("trip_quality_profile", raw_trips=trips),
        [("2024-05", 4, 1, 1, 1, 1, 3), (None, 1, 0, 0, 0, 1, 0)],
    )


def test_station_totals(query):
    stored_metrics = [
        ("m", "1", "A", 1, None),
        ("m", "2", "A", 1, 4),
        ("n", "1", "A", 0, 0),
    ]
    stored_metrics += [("m", "3", " ", 2, 0), ("m", "4", "", 9, 9)]
    assert_rows_equal(
        query("station_totals", stored_metrics=stored_metrics),
        [("A", 2, 2, 4, 2, 0.75), (" ", 1, 2, 0, -2, 0.25)],
    )


def test_top_stations_monthly(query):
    trips = [
        make_trip(start="z", end="z"),
        *(make_trip(start=name, end=None) for name in "jihgfedcbaZ"),
        *[make_trip(start="", end="")] * 3,
    ]
    expected = [
        (1, "z", 1, 1),
        *((rank, name, 1, 0) for rank, name in enumerate("Zabcdefgh", 2)),
    ]
    assert_rows_equal(
        query("top_stations_monthly", raw_trips=trips).drop("period"), expected
    )


def test_station_hourly_profile(query):
    trips = [
        make_trip("2024-05-06"),
        *[make_trip("2024-05-05T23:59:59+03:00")] * 3,
        make_trip(start=""),
        make_trip(start=None),
    ]
    assert_rows_equal(
        query("station_hourly_profile", raw_trips=trips),
        [("A", 1, 0, 1, 0.25), ("A", 7, 23, 3, 0.75)],
    )


def test_ridership_by_temperature(query):
    readings = [
        (1, 4.0, 10.0),
        (1, 6.0, NAN),
        (1, 61.0, 20.0),
        (2, 9.9, None),
        (3, -0.1, NAN),
        (4, None, 8.0),
    ]
    trips = [
        make_trip(f"2024-05-0{day}", temperature=temperature, speed=speed)
        for day, temperature, speed in readings
    ]
    expected = [(5, 2, 4, 2.0, 15.0), (-5, 1, 1, 1.0, None), (None, 1, 1, 1.0, 8.0)]
    assert_rows_equal(query("ridership_by_temperature", raw_trips=trips), expected)


def test_speed_temperature_fit(query):
    readings = [
        (5, -60.0, 20.0),
        (5, 60.0, 50.0),
        (5, 0.0, 0.0),
        (5, 0.0, 50.1),
        (5, NAN, 9.0),
        (6, 1.0, 5.0),
        (6, 1.0, 7.0),
    ]
    trips = [
        make_trip(f"2024-0{month}-01", temperature=temperature, speed=speed)
        for month, temperature, speed in readings
    ]
    assert_rows_equal(
        query("speed_temperature_fit", raw_trips=trips),
        [("2024-05", 2, 0.25, 35.0), ("2024-06", 2, None, None)],
    )


def test_station_flow_without_repeats(query):
    trips = [
        make_trip("2024-05-01", None, "", speed=NAN, received_at=NOON + offset * SECOND)
        for offset in range(3)
    ]
    trips.append(
        make_trip("2024-05-01 00:00:00", None, "", speed=NAN, return_time="2024-05-01")
    )
    expected = [("2024-05", "unknown", 2, 0, 2, 0), ("2024-05", "", 0, 2, 0, 2)]
    assert_rows_equal(query("station_flow_without_repeats", raw_trips=trips), expected)


def test_station_flow_by_identity(query):
    trips = [
        make_trip(start="Old", end="Lone", return_id=None),
        make_trip(start="New", end="New", return_id=7),
    ]
    expected = [("2024-05", "New", 2, 1, 2), ("2024-05", "Lone", 0, 1, 1)]
    assert_rows_equal(query("station_flow_by_identity", raw_trips=trips), expected)


def test_parse_notifications(query):
    message = make_records_payload(entry("a+%zz"), entry("second"))
    payload = make_records_payload(
        entry("bare"),
        make_queue_record(""),
        make_queue_record(message),
        make_notification_record(message),
        make_queue_record(message[:-1]),
    )
    result_df = query(
        "parse_notifications",
        handler_events=[(1, NOON, payload), (2, NOON, payload[:-1]), (3, NOON, None)],
    )
    assert_rows_equal(
        result_df, [(1, 2, "b", "a+%zz"), (1, 3, None, None), (1, 4, None, None)]
    )


def test_build_notifications(query):
    objects = files(
        dict.fromkeys(["metrics/a b+ä*~.csv", "metrics/x.CSV", "raw/x.csv"], ""), 'q"'
    )
    message = (
        '{"Records":[{"eventSource":"aws:s3","awsRegion":"us-east-1","eventName":"ObjectCreated:Put",'
        '"s3":{"bucket":{"name":"q\\""},"object":{"key":"metrics/a+b%2B%C3%A4*%7E.csv"}}}]}'
    )
    assert_rows_equal(
        query("build_notifications", bucket_objects=objects),
        [('q"', "metrics/a b+ä*~.csv", message)],
    )


def test_approx_frequent_routes(query):
    trips = [make_trip("junk", str(station), "0") for station in range(100)] * 5
    trips += [make_trip(start="0", end="1"), *[make_trip(end="")] * 9]
    assert_rows_equal(
        query("approx_frequent_routes", raw_trips=trips),
        [(str(station), "0", 5) for station in range(100)],
    )


def test_daily_metrics_scan(query):
    contents = {
        "a": "avg_speed,date,avg_distance\n1e1,2020-02-29,n/a\n-0.5,2019-02-29\n",
        "long": "date\n1,2",
    }
    expected = [
        ("a", date(2020, 2, 29), 2020, 29, None, None, 10.0, None),
        ("a", *[None] * 5, -0.5, None),
    ]
    assert_rows_equal(
        query("daily_metrics_scan", daily_files=files(contents)), expected
    )


def test_replace_trip_months(query):
    new_files = files(
        {
            "a.csv": "Departure\n2024-05-09\n2024-06-01\n2024-06-01\n2024-04-31",
            "b.txt": "departure\n2024-04-02",
        }
    )
    months = query(
        "replace_trip_months",
        raw_trips=[make_trip("2024-04-01"), make_trip(), make_trip()],
        trip_files=new_files,
    )
    assert_rows_equal(
        months.drop("period", "last_departure"),
        [
            ("kept", 1, datetime(2024, 4, 1)),
            ("replaced", 1, datetime(2024, 5, 9)),
            ("added", 2, datetime(2024, 6, 1)),
        ],
    )
