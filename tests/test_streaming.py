"""Tests for streaming jobs with incremental input, restarts between batches and simulated mid-batch failures."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from spokeflow import schemas
from spokeflow.jobs.load import replay_metrics
from spokeflow.sources.keyed_table import metrics_table
from spokeflow.sources.tables import read_if_present
from spokeflow.streaming import files, loader, trips
from tests.builders import (
    METRICS_HEADER,
    append_parquet,
    entry,
    make_notification_record,
    make_records_payload,
    pack_files,
    make_queue_record,
    make_trip,
    write_files,
)
from tests.compare import assert_rows_equal

MAY = "metrics/metrics_2024-05.csv"
JUNE = "metrics/metrics_2024-06.csv"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on all available input, delete its last commit to simulate a crash, then restart it."""

    def run_and_drop_last_commit(start_query, *paths) -> None:
        start_query(
            spark, *map(str, paths), str(tmp_path / "checkpoint")
        ).awaitTermination()
        commits_dir = tmp_path / "checkpoint" / "commits"
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run_with_restart(start_query, *paths) -> None:
        run_and_drop_last_commit(start_query, *paths)
        start_query(
            spark, *map(str, paths), str(tmp_path / "checkpoint")
        ).awaitTermination()

    return run_with_restart


def enqueue_payloads(queue: Path, payloads: dict[int, str | None]) -> None:
    rows = [
        (delivery_id, datetime(2024, 7, 1), payload)
        for delivery_id, payload in payloads.items()
    ]
    append_parquet(queue, rows, schemas.DELIVERIES_SCHEMA)


def test_loader_handles_duplicate_out_of_order_and_malformed_messages(
    spark, tmp_path, run
):
    queue, store, table, dead_letter_dir = (
        tmp_path / name for name in ("queue", "store", "table", "dead")
    )
    write_files(
        store,
        {f"b/{MAY}": METRICS_HEADER + "A,1,1\nB,1,1\nC,x,1\n", "b/metrics/bad": ""},
        2_000,
    )
    enqueue_payloads(
        queue,
        {
            1: make_records_payload(
                make_notification_record(
                    make_records_payload(entry(MAY), entry(JUNE), entry("metrics/bad"))
                )
            ),
            2: "{cut",
        },
    )
    run(loader.start_loader, queue, store, table, dead_letter_dir)

    write_files(store, {f"older/{MAY}": METRICS_HEADER + "B,7,7\nD,7,7\n"}, 1_000)
    write_files(store, {f"b/{MAY}": METRICS_HEADER + "A,2,2\n"}, 3_000)
    enqueue_payloads(
        queue, {3: make_records_payload(entry(MAY, "older"), entry(MAY), entry(MAY))}
    )
    run(loader.start_loader, queue, store, table, dead_letter_dir)

    metrics_df = (
        metrics_table(spark, str(table)).read().select(*schemas.METRICS_COLUMNS)
    )
    assert_rows_equal(metrics_df, [("A", 2, 2), ("B", 1, 1), ("D", 7, 7)])
    assert_rows_equal(
        read_if_present(
            spark, f"{dead_letter_dir}/notifications", loader.DEAD_LETTERS_SCHEMA
        ),
        [
            (1, 0, 1, "missing_object", "b", JUNE),
            (1, 0, 2, "unreadable_object", "b", "metrics/bad"),
            (2, None, None, "bad_payload", None, None),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{dead_letter_dir}/rows").select("station_name", "reason"),
        [("C", "departure_count")],
    )


def test_running_loader_processes_replayed_files(spark, tmp_path):
    queue = str(tmp_path / "queue, [new]")
    table = str(tmp_path / "table")
    objects = {f"b/{key}": METRICS_HEADER + "A,1,1\n" for key in (MAY, JUNE)} | {
        "other/raw/x.csv": ""
    }
    store = write_files(tmp_path / "store", objects)
    query = loader.start_loader(
        spark,
        queue,
        store,
        table,
        f"{tmp_path}/dead",
        f"{tmp_path}/checkpoint",
        "1 second",
    )
    try:
        for replay_all, months in [
            (False, ["2024-05"]),
            (True, ["2024-05", "2024-06"]),
        ]:
            assert replay_metrics(spark, store, queue, replay_all) == len(months)
            query.processAllAvailable()
            assert_rows_equal(
                metrics_table(spark, table).read().select("date"), zip(months)
            )
    finally:
        query.stop()


def test_router_routes_direct_and_wrapped_notifications_exactly_once(
    spark, tmp_path, run
):
    test_event = make_queue_record(json.dumps({"Event": "s3:TestEvent"}))
    enqueue_payloads(
        tmp_path / "queue",
        {
            1: make_records_payload(
                test_event, make_queue_record("{oops"), entry(MAY), entry("raw/x.csv")
            )
        },
    )
    run(loader.start_router, tmp_path / "queue", tmp_path / "routed")
    enqueue_payloads(
        tmp_path / "queue",
        {
            2: make_records_payload(
                make_notification_record(
                    make_records_payload(entry("metrics/%zz"), entry("metrics/a+b"))
                )
            )
        },
    )
    run(loader.start_router, tmp_path / "queue", tmp_path / "routed")

    routed_df = read_if_present(spark, str(tmp_path / "routed"), loader.ROUTED_SCHEMA)
    assert_rows_equal(
        routed_df,
        [(1, 2, 0, "b", MAY, "2024-05"), (2, 0, 1, "b", "metrics/a b", "a b")],
    )


def test_triage_does_not_duplicate_dead_letters(spark, tmp_path, run):
    for delivery_id in (1, 2):
        enqueue_payloads(
            tmp_path / "queue",
            {
                delivery_id: make_records_payload(
                    make_queue_record(make_records_payload()), {"s3": {}}
                )
            },
        )
        run(
            loader.start_triage,
            tmp_path / "queue",
            tmp_path / "store",
            tmp_path / "dead",
        )

    failures = [(0, None, "bad_message", None, None), (1, 0, "bad_entry", None, None)]
    dead_letters = read_if_present(
        spark, str(tmp_path / "dead"), loader.DEAD_LETTERS_SCHEMA
    )
    assert_rows_equal(
        dead_letters,
        [(delivery_id, *failure) for delivery_id in (1, 2) for failure in failures],
    )


@pytest.mark.parametrize("drop", [write_files, pack_files])
def test_exports_are_ingested_exactly_once_regardless_of_file_age(
    spark, tmp_path, run, drop
):
    first_batch = {
        "a 100%.csv": "Departure,Colour\n2024-05-01,röd\n".encode("latin-1"),
        "sub/x.csv": "departure\n2024-05-01",
    }
    source = drop(tmp_path / "in", first_batch, 1_700_000_000)
    run(files.start_trip_ingest, source, tmp_path / "table")
    second_batch = {
        "b.csv": "departure\n2024-05-02\njunk\n",
        "long.csv": "departure\n1,2\n",
    }
    second_batch["twice.csv"] = "departure,note,Note,DEPARTURE\n2024-06-01,1,2,3"
    drop(tmp_path / "in", second_batch, 1_000_000_000)
    run(files.start_trip_ingest, source, tmp_path / "table")

    ingested_df = read_if_present(
        spark, str(tmp_path / "table"), files.INGESTED_TRIPS_SCHEMA
    )
    assert_rows_equal(
        ingested_df.select("file_path", "period", "extra"),
        [
            ("a 100%.csv", "2024-05", {"colour": "röd"}),
            ("b.csv", "2024-05", {}),
            (
                "twice.csv",
                "2024-06",
                {"note": "1", "note_Column3": "2", "departure_Column4": "3"},
            ),
        ],
    )
    skipped_df = spark.read.parquet(str(tmp_path / "table" / "_skipped_files")).drop(
        "batch"
    )
    assert_rows_equal(skipped_df, [("long.csv", "long_row")])


def test_metrics_watch_appends_files_from_new_buckets(spark, tmp_path, run):
    store = write_files(
        tmp_path / "store",
        {f"a/{MAY}": METRICS_HEADER + "A,1,x\n", "a/raw/x.csv": "a\n1\n"},
    )
    run(files.start_metrics_watch, store, tmp_path / "table")
    write_files(
        tmp_path / "store", {"b/metrics/ä +/metrics_2024-06.csv": "return_count\n2\n"}
    )
    run(files.start_metrics_watch, store, tmp_path / "table")

    assert_rows_equal(
        read_if_present(spark, str(tmp_path / "table"), files.METRIC_ROWS_SCHEMA),
        [
            ("a", MAY, "2024-05", "A", 1, None),
            ("b", "metrics/ä +/metrics_2024-06.csv", "2024-06", None, None, 2),
        ],
    )


def feed_trips(run, start_query, tmp_path) -> str:
    """Stream three trips, then a duplicate received months later and a late trip. Return the output table path."""
    duplicate_fields = {
        "departure": "2024-03-31 02:10:00",
        "return_time": "2024-04-01",
        "speed": float("nan"),
    }
    batches = [
        [
            make_trip(**duplicate_fields, temperature=0.0),
            make_trip("2024-05-01", None, "unknown"),
            make_trip("junk"),
        ],
        [
            make_trip(
                **duplicate_fields, temperature=-0.0, received_at=datetime(2025, 1, 1)
            ),
            make_trip("2024-03-31 02:50:00", end=""),
        ],
    ]
    for rows in batches:
        run(start_query, append_parquet(tmp_path / "trips", rows), tmp_path / "table")
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    return str(tmp_path / "table")


def test_station_flow_updates_incrementally(spark, tmp_path, run):
    metrics_df = metrics_table(
        spark, feed_trips(run, trips.start_station_flow, tmp_path)
    ).read()
    assert_rows_equal(
        metrics_df.select("date", *schemas.METRICS_COLUMNS),
        [
            ("2024-03", "A", 3, 0),
            ("2024-03", "B", 0, 2),
            ("2024-03", "", 0, 1),
            ("2024-05", "unknown", 1, 1),
        ],
    )


def test_late_trips_update_daily_averages(spark, tmp_path, run):
    daily_df = trips.daily_table(
        spark, feed_trips(run, trips.start_daily_averages, tmp_path)
    ).read()
    assert_rows_equal(
        daily_df.select("date", "trips", "avg_speed", "avg_temperature"),
        [(date(2024, 3, 31), 3, 12.0, 5.0), (date(2024, 5, 1), 1, 12.0, 15.0)],
    )


def test_hourly_flow_deduplicates_across_restarts(spark, tmp_path, run):
    assert_rows_equal(
        trips.hourly_table(
            spark, feed_trips(run, trips.start_hourly_flow, tmp_path)
        ).read(),
        [
            ("A", datetime(2024, 3, 31, 2), 2, 0),
            ("B", datetime(2024, 4, 1), 0, 1),
            ("unknown", datetime(2024, 5, 1), 0, 1),
        ],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_rows_without_valid_departure_do_not_update_state(spark, tmp_path):
    source = append_parquet(tmp_path / "trips", [make_trip("junk"), make_trip(None)])
    query = trips.start_hourly_flow(
        spark, source, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    assert {
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    } == {0}


def test_hourly_flow_deduplicates_before_shuffle_and_stores_one_state_row_per_trip(
    spark, tmp_path
):
    for _ in range(3):
        source = append_parquet(
            tmp_path / "trips", [make_trip(), make_trip(distance=1.0)] * 500
        )
    query = trips.start_hourly_flow(
        spark, source, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()

    dedupe_operators = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert [operator.numRowsUpdated for operator in dedupe_operators] == [2]
    assert dedupe_operators[0].customMetrics["numDroppedDuplicateRows"] <= 4
    counts = trips.hourly_table(spark, f"{tmp_path}/table").read()
    assert_rows_equal(counts.drop("hour_start"), [("A", 2, 0), ("B", 0, 2)])


def test_hourly_flow_deduplicates_on_all_columns_with_null_safe_equality(
    spark, tmp_path, run
):
    rows_with_nulls = [make_trip(**{column: None}) for column in schemas.TRIP_COLUMNS]
    rows = [
        make_trip(),
        make_trip(start=""),
        make_trip(return_time="junk"),
        make_trip(speed=float("nan")),
        *rows_with_nulls,
    ]
    run(
        trips.start_hourly_flow,
        append_parquet(tmp_path / "trips", sorted(rows * 2, key=str)),
        tmp_path / "table",
    )

    counts = trips.hourly_table(spark, f"{tmp_path}/table").read()
    assert_rows_equal(counts.drop("hour_start"), [("A", 11, 0), ("B", 0, 10)])
