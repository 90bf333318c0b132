from datetime import datetime

import pytest

from spokeflow import schemas
from spokeflow.jobs import load
from spokeflow.sources import keyed_table
from spokeflow.sources.keyed_table import KeyedTable, metrics_table
from tests.builders import (
    METRICS_HEADER,
    append_parquet,
    read_files_recursively,
    make_df,
    make_tagged_item,
    write_files,
)
from tests.compare import assert_rows_equal

SCHEMA = "date STRING, name STRING, value INT, version INT"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ("date", "name"), "date")


def put(table, *rows, version=()):
    return table.upsert(make_df(table.spark, rows, SCHEMA), version)


def read_stored_counts(spark, path):
    return (
        metrics_table(spark, str(path)).read().select("date", *schemas.METRICS_COLUMNS)
    )


def test_upsert_replaces_whole_rows_and_preserves_other_partitions(table, tmp_path):
    assert table.read().isEmpty()
    unchanged_rows = [
        ("2024-04", "a", 1, 1),
        ("2024-05", "b", 1, 1),
        ("", "a", 1, 1),
        ("x/y=" * 99, "a", 1, 1),
    ]
    assert put(table, *unchanged_rows, ("2024-05", "a", 1, 1)) == 5
    april_files = read_files_recursively(tmp_path / "table" / "month=2024-04")

    changes = [
        ("2024-05", "a", None, None),
        ("2024-05 (2)", "a", 2, 2),
        ("2024-06", "a", 2, 2),
    ]
    for _ in range(2):
        assert put(table, *changes) == 3
        assert_rows_equal(table.read(), unchanged_rows + changes)
    assert put(table) == 0
    assert (
        april_files
        and read_files_recursively(tmp_path / "table" / "month=2024-04") == april_files
    )
    assert_rows_equal(table.read(["2024-04"]), unchanged_rows[:1])


def test_older_version_does_not_overwrite_newer_version(table):
    put(
        table,
        ("2024-05", "newer", 1, 5),
        ("2024-05", "equal", 1, 3),
        ("2024-05", "none", 1, None),
    )
    put(
        table,
        *[("2024-05", name, 2, 3) for name in ("newer", "equal", "none")],
        version=["version"],
    )
    assert_rows_equal(
        table.read().select("name", "value"), [("newer", 1), ("equal", 2), ("none", 2)]
    )


def test_interrupted_partition_overwrite_recovers_without_data_loss(
    table, tmp_path, monkeypatch
):
    put(table, ("2024-04", "a", 1, 1), ("2024-05", "a", 1, 1), ("2024-05", "b", 1, 1))

    def delete_may_files_and_interrupt(*_):
        for part_file in (tmp_path / "table" / "month=2024-05").iterdir():
            part_file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "_replace_months", delete_may_files_and_interrupt)
        put(table, ("2024-05", "a", 2, 2))

    expected_a_rows = [("2024-04", "a", 1, 1), ("2024-05", "a", 2, 2)]
    assert_rows_equal(table.read(), [*expected_a_rows, ("2024-05", "b", 1, 1)])
    put(table, ("2024-06", "a", 3, 3))
    put(table, ("2024-05", "b", 4, 4))
    assert_rows_equal(
        table.read(), [*expected_a_rows, ("2024-05", "b", 4, 4), ("2024-06", "a", 3, 3)]
    )


def test_large_partition_is_merged_and_written_by_multiple_tasks(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_ROWS_PER_TASK", 100)
    put(table, *[("2024-05", str(i), 1, 1) for i in range(1000)])
    put(table, *[("2024-05", str(i), 2, 2) for i in range(900, 1100)])
    assert_rows_equal(table.read().groupBy("value").count(), [(1, 900), (2, 200)])
    assert len(list((tmp_path / "table" / "month=2024-05").glob("*.parquet"))) > 1


def test_unpartitioned_parquet_table_is_read_only(table, tmp_path):
    append_parquet(tmp_path / "table", [("2024-05", "a", 1, 1)], SCHEMA)
    with pytest.raises(ValueError, match="not divided by month"):
        put(table, ("2024-05", "a", 2, 2))
    assert_rows_equal(table.read(), [("2024-05", "a", 1, 1)])


def test_keeps_latest_put_across_batches_and_quarantines_invalid_puts(spark, tmp_path):
    early = datetime(2024, 6, 1)
    late = datetime(2024, 6, 2)
    first_batch = [
        (2, late, make_tagged_item(departures="2")),
        (3, late, make_tagged_item(return_count=None)),
        (4, late, "{cut"),
    ]
    second_batch = [
        (9, early, make_tagged_item(departures="9")),
        (8, early, make_tagged_item(station="B")),
    ]
    for batch_id, rows in [
        ("first", first_batch),
        ("second", second_batch),
        ("first", first_batch),
    ]:
        load.apply_puts(
            make_df(spark, rows, schemas.PUTS_SCHEMA),
            str(tmp_path / "table"),
            str(tmp_path / "bad"),
            batch_id,
        )

    assert_rows_equal(
        read_stored_counts(spark, tmp_path / "table"),
        [("2024-05", "A", 1, None), ("2024-05", "B", 1, 2)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad")),
        [(4, late, "{cut", "bad_json", "first")],
    )


def test_backfill_loads_each_item_from_its_latest_file(spark, tmp_path):
    newer_files = {
        "a/metrics/metrics_2024-05.csv": METRICS_HEADER
        + "A,1,1\nA,2,2\n,4,0\n,0,5\nB,nan,1\n"
    }
    older_files = {
        "b/metrics/metrics_2024-05.csv": "station_name,return_count\nA,9\nB,9\n",
        "b/metrics/done": "",
    }
    write_files(tmp_path / "store", newer_files, modified=2_000)
    store_path = write_files(tmp_path / "store", older_files, modified=1_000)

    assert (
        load.backfill_metrics(
            spark, store_path, str(tmp_path / "table"), str(tmp_path / "bad")
        )
        == 3
    )
    items_df = (
        metrics_table(spark, str(tmp_path / "table"))
        .read()
        .select(*schemas.METRICS_COLUMNS, "bucket")
    )
    assert_rows_equal(
        items_df, [("A", 3, 3, "a"), ("unknown", 4, 5, "a"), ("B", 0, 9, "b")]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad/files")).drop("batch"),
        [("b", "metrics/done", "no_header")],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "bad/rows")).select(
        "station_name", "departure_text", "reason"
    )
    assert_rows_equal(rejected_df, [("B", "nan", "departure_count")])


def test_direct_load_reads_only_first_raw_file_per_bucket(spark, tmp_path):
    trips_csv = "departure_name,return_name\nA,\n,A\n"
    objects = {
        "a/raw/2024-05.csv": trips_csv,
        "a/raw/2024-06.csv": trips_csv,
        "b/raw-x/1.csv": "",
        "b/raw/2.csv": trips_csv,
    }
    assert (
        load.load_period_direct(
            spark, write_files(tmp_path / "store", objects), str(tmp_path / "table")
        )
        == 2
    )
    assert_rows_equal(
        read_stored_counts(spark, tmp_path / "table"),
        [("2024-05", "A", 1, 1), ("2024-05", "unknown", 1, 1)],
    )
