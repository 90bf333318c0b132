"""Test the maintenance jobs that repair and compact stored data."""

import random
from datetime import datetime

import pytest

from spokeflow import schemas
from spokeflow.jobs import compact, load, repair
from spokeflow.operators import gaps
from spokeflow.operators.gaps import fill_gaps
from spokeflow.operators.trips import clean_trips
from spokeflow.scratch import materialize
from spokeflow.sources.month_tables import read_months
from spokeflow.sources.tables import read_if_present
from tests.builders import (
    METRICS_HEADER,
    read_files_recursively,
    make_df,
    make_tagged_item,
    make_trip,
    write_files,
)
from tests.compare import assert_rows_equal

TRIPS_CSV = "departure_name,return_name\nA,\nA,A\n"


def test_recount_republishes_only_mismatched_months_and_is_idempotent(spark, tmp_path):
    correct_csv = METRICS_HEADER + ",0,1\nA,2,1\n"
    published = {
        "1": METRICS_HEADER + "A,1,1\nA,1,0\nunknown,0,1\nB,nan,1\n",
        "2": correct_csv + "B,0,1\n",
        "3": "",
    }
    objects = {
        f"b/metrics/metrics_{name}.csv": text for name, text in published.items()
    }
    store_path = write_files(
        tmp_path / "store",
        objects
        | {f"b/raw/{name}.csv": TRIPS_CSV for name in ("1", "2", "3", "4", "x/5")},
    )
    files_before = read_files_recursively(tmp_path / "store")

    assert (
        repair.recount_metrics(
            spark, store_path, f"{tmp_path}/queue", f"{tmp_path}/audit"
        )
        == 3
    )
    audit_df = read_if_present(
        spark, f"{tmp_path}/audit", repair.RECOUNT_AUDIT_SCHEMA
    ).filter("station_name != 'unknown'")
    assert_rows_equal(
        audit_df.drop("bucket", "metrics_key"),
        [("A", 2, 1, 2, 1, False), ("A", 2, 1, 2, 1, True), ("B", 0, 0, 0, 1, True)]
        + [("A", 2, 1, None, None, True)] * 2,
    )
    assert read_files_recursively(tmp_path / "store") == files_before | {
        f"b/metrics/metrics_{name}.csv": correct_csv.encode() for name in "234"
    }
    assert (
        repair.recount_metrics(
            spark, store_path, f"{tmp_path}/queue", f"{tmp_path}/audit"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/queue").count() == 3


def test_reload_always_overwrites_newer_direct_loads_and_puts(spark, tmp_path):
    write_files(
        tmp_path / "store",
        {"b/metrics/metrics_2024-05.csv": METRICS_HEADER + "A,1,1\nB,1,1\n"},
        1_000,
    )
    store_path = write_files(
        tmp_path / "store", {"b/raw/2024-05.csv": TRIPS_CSV}, 2_000
    )
    table_path = f"{tmp_path}/table"

    def reload_and_read_audit(audit_path: str):
        repair.repair_by_reload(
            spark,
            f"{tmp_path}/queue",
            store_path,
            table_path,
            f"{tmp_path}/dead",
            f"{tmp_path}/state",
            audit_path,
        )
        return read_if_present(spark, audit_path, repair.RELOAD_AUDIT_SCHEMA).drop(
            *schemas.ITEM_KEY
        )

    load.load_period_direct(spark, store_path, table_path)
    assert_rows_equal(
        reload_and_read_audit(f"{tmp_path}/first"),
        [("A", 1, 1, "repaired"), ("B", 1, 1, "added"), ("unknown", 0, 1, "no_file")],
    )
    load.apply_puts(
        make_df(
            spark,
            [(1, datetime(2030, 1, 1), make_tagged_item(return_count=None))],
            schemas.PUTS_SCHEMA,
        ),
        table_path,
        f"{tmp_path}/q",
    )
    assert_rows_equal(
        reload_and_read_audit(f"{tmp_path}/again"),
        [
            ("A", 1, 1, "repaired"),
            ("B", 1, 1, "confirmed"),
            ("unknown", 0, 1, "no_file"),
        ],
    )


def test_fill_gaps_forward_fills_and_falls_back_to_first_value(spark):
    rows = [
        make_trip(
            "2020-01-01 08:00:00", None, " ", return_id=None, temperature=float("nan")
        ),
        make_trip("2024-05-01 08:00:00", "b", "\t", temperature=7.0),
        make_trip("2024-05-01 08:00:00", "", "a", return_id=1, temperature=3.0),
        make_trip("2024-05-01 08:10:00", "c", None, return_id=9, temperature=None),
        make_trip("2024-05-01 08:20:00", "d", "x", temperature=9.0),
        *[make_trip("2025-01-01 08:00:00", "  ", None, temperature=float("inf"))] * 2,
    ]
    filled_df = fill_gaps(clean_trips(make_df(spark, rows))).select(
        *schemas.STATION_NAMES, "temperature", "filled"
    )
    expected = [
        ("a", None, 3.0, 2),
        ("b", "\t", 7.0, 0),
        ("a", "a", 3.0, 1),
        ("c", None, 3.0, 1),
        ("d", "x", 9.0, 0),
    ]
    assert_rows_equal(filled_df, expected + [("d", "x", 9.0, 3)] * 2)


@pytest.mark.parametrize("count", [0, 8, 200])
def test_fill_gaps_matches_brute_force(spark, count):
    rng = random.Random(count)
    ids = [None, 1, 1, 1, *range(2, 12)]
    names = [None, None, "a", "b", "c"]
    times = [
        f"2024-03-{day} {hour:02}:{minute:02}:00"
        for day in (29, 30, 31)
        for hour in (0, 2, 23)
        for minute in (0, 59)
    ]
    columns = [
        "departure",
        "departure_id",
        "departure_name",
        "return_id",
        "return_name",
        "temperature",
    ]
    rows = [
        tuple(
            map(rng.choice, [times, ids, names, ids, names, [*[None] * 20, 1.0, 2.0]])
        )
        for _ in range(count)
    ]
    rows += rows[:5]

    def get_fill_value(time: str, readings: list[tuple]):
        non_null = [reading for reading in readings if reading[1] is not None]
        latest_time = max((ts for ts, _ in non_null if ts <= time), default="")
        return min(
            (reading for reading in non_null if reading[0] >= latest_time),
            default=(None, None),
        )[1]

    def get_station_name(station_id: int | None, time: str) -> str | None:
        return station_id and get_fill_value(
            time,
            [
                (row[0], row[i + 1])
                for row in rows
                for i in (1, 3)
                if row[i] == station_id
            ],
        )

    temperature_readings = [(row[0], row[5]) for row in rows]
    expected = [
        (
            start_name or get_station_name(start_id, time),
            end_name or get_station_name(end_id, time),
            temperature or get_fill_value(time, temperature_readings),
        )
        for time, start_id, start_name, end_id, end_name, temperature in rows
    ]
    filled_df = fill_gaps(
        clean_trips(
            make_df(spark, [make_trip(**dict(zip(columns, row))) for row in rows])
        )
    )
    assert_rows_equal(filled_df.select(*schemas.STATION_NAMES, "temperature"), expected)


def test_fill_gaps_scans_trips_once_each_for_names_and_temperatures(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(gaps, "materialize", capture_plan_and_materialize)
    fill_gaps(
        clean_trips(
            make_df(spark, [make_trip(), make_trip(start=None, temperature=None)])
        )
    )
    assert "".join(plans).count("LocalTableScan") == 2


@pytest.fixture
def delivered(spark, tmp_path):
    """Write a trips table with eight files for May and one for June, and return the trips."""
    rows = [
        make_trip(distance=i / 7, received_at=datetime(2024, 6, 1 + i % 8))
        for i in range(4000)
    ]
    trips_df = clean_trips(
        make_df(
            spark, [*rows, *[make_trip("2024-06-01", None, speed=float("nan"))] * 2]
        )
    )
    compact.append_trips(trips_df, str(tmp_path))
    return trips_df


def test_compaction_merges_to_target_size_and_skips_compacted_partitions(
    spark, tmp_path, delivered
):
    table_path = str(tmp_path)
    june_files = read_files_recursively(tmp_path / "period=2024-06")
    _, file_count, total_bytes = (
        compact.get_partition_sizes(spark, table_path)
        .filter("period = '2024-05'")
        .first()
    )
    target_bytes = total_bytes // 3 + 1
    assert file_count == 8 and compact.compact_months(
        spark, table_path, target_bytes
    ) == ["2024-05"]

    file_sizes = [
        part_file.stat().st_size
        for part_file in tmp_path.glob("period=2024-05/*.parquet")
    ]
    assert len(file_sizes) <= 3 and max(file_sizes) <= 2 * target_bytes
    assert read_files_recursively(tmp_path / "period=2024-06") == june_files
    assert_rows_equal(
        read_months(spark, table_path).select(*delivered.columns), delivered
    )
    assert (
        compact.compact_months(spark, table_path) == ["2024-05"]
        and compact.compact_months(spark, table_path) == []
    )


@pytest.mark.parametrize("files_lost", [0, 3, 8])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, delivered, monkeypatch, files_lost
):
    def delete_files_and_interrupt(*_):
        for part_file in sorted(tmp_path.glob("period=2024-05/*.parquet"))[:files_lost]:
            part_file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compact, "replacing_partitions", delete_files_and_interrupt)
        compact.compact_months(spark, str(tmp_path))
    compact.compact_months(spark, str(tmp_path))
    assert_rows_equal(
        compact.get_partition_sizes(spark, str(tmp_path)).drop("bytes"),
        [("2024-05", 1), ("2024-06", 1)],
    )
    assert_rows_equal(
        read_months(spark, str(tmp_path)).select(*delivered.columns), delivered
    )


def test_compaction_rejects_nested_partitions(spark, tmp_path):
    batches_df = spark.range(2).selectExpr("id", "'2024-05' AS period", "id AS batch")
    batches_df.write.partitionBy("period", "batch").parquet(f"{tmp_path}/table")
    with pytest.raises(ValueError, match="also divided by batch"):
        compact.compact_months(spark, f"{tmp_path}/table")
