from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from spokeflow import schemas
from spokeflow.jobs.publish import (
    Site,
    UploadReport,
    load_raw_zone,
    publish_months,
    publish_station_metrics,
    refresh_months,
)
from spokeflow.operators.notifications import get_metrics_notifications
from spokeflow.operators.trips import clean_trips
from spokeflow.sources import csv_sinks
from spokeflow.sources.object_store import ObjectStore
from tests.builders import (
    EPOCH,
    METRICS_HEADER,
    read_files_recursively,
    make_df,
    make_trip,
    write_files,
)
from tests.compare import assert_rows_equal

# Synthetic test data.
MAY_CSV = '\ufeffdeparture,departure_name,return_name,note\r\nx,A," B,""2""",n\r\nx,A,\r\nx,,A\r\n'
HEADER_ONLY_CSV = "departure_name,return_name\n"


def read_notified_objects(spark, queue):
    return get_metrics_notifications(spark.read.parquet(str(queue))).select(
        "bucket", "object_key"
    )


def test_load_raw_zone_copies_uploads_verbatim_and_preserves_other_objects(
    spark, tmp_path
):
    existing_objects = {
        "b/raw/2024-05.csv": b"old",
        "b/raw/2024-06.csv": b"old",
        "b/raw/2024-07.csv": b"old",
        "b/x": b"x",
    }
    source_files = {
        "b/2024-05.csv": MAY_CSV,
        "b/2024-06.csv": HEADER_ONLY_CSV,
        "b/2024-07.csv": "",
        "b/2024-08.csv.tmp": MAY_CSV,
        "b/metrics_2022-01.csv": METRICS_HEADER,
        "new/2024-05.csv": MAY_CSV,
    }
    source = write_files(tmp_path / "in", source_files)
    store = write_files(tmp_path / "store", existing_objects)

    assert load_raw_zone(spark, source, store) == UploadReport(
        files_taken=3, files_skipped=3
    )
    assert read_files_recursively(tmp_path / "store") == existing_objects | {
        "b/raw/2024-05.csv": MAY_CSV.encode(),
        "b/raw/2024-06.csv": HEADER_ONLY_CSV.encode(),
        "new/raw/2024-05.csv": MAY_CSV.encode(),
    }


def test_publishes_one_metrics_file_and_notification_per_monthly_file(spark, tmp_path):
    source_files = {
        "2024-05 +ä.csv": MAY_CSV,
        "2024-06.csv": HEADER_ONLY_CSV,
        "metrics_2022-01.csv": METRICS_HEADER,
    }
    source = write_files(tmp_path / "in", source_files)
    expected = {
        "b/raw/2024-05 +ä.csv": MAY_CSV,
        "b/raw/2024-06.csv": HEADER_ONLY_CSV,
        "b/metrics/metrics_2024-05 +ä.csv": METRICS_HEADER
        + '" B,""2""",0,1\n,0,1\n,1,0\nA,2,1\n',
        "b/metrics/metrics_2024-06.csv": METRICS_HEADER,
    }
    keys = [
        ("b", "metrics/metrics_2024-05 +ä.csv"),
        ("b", "metrics/metrics_2024-06.csv"),
    ]
    for run_count in (1, 2):
        report = publish_station_metrics(
            spark, source, f"{tmp_path}/store", f"{tmp_path}/queue", "b"
        )
        assert report == UploadReport(files_taken=2, files_skipped=1)
        assert read_files_recursively(tmp_path / "store") == {
            name: text.encode() for name, text in expected.items()
        }
        assert_rows_equal(
            read_notified_objects(spark, tmp_path / "queue"), keys * run_count
        )
    assert set(read_files_recursively(tmp_path / "in")) == set(source_files)


def test_late_trips_republish_only_affected_months(spark, tmp_path):
    cutoff = datetime(2024, 7, 1)
    site = Site(str(tmp_path / "store"), "b", str(tmp_path / "queue"))
    rows = [
        make_trip("2024-04-01"),
        make_trip("2024-05-01"),
        make_trip("2024-05-02", received_at=cutoff),
    ]
    trips = clean_trips(make_df(spark, rows))
    metrics_dir = tmp_path / "store" / "b" / "metrics"

    assert refresh_months(trips, site, until=cutoff) == ["2024-04", "2024-05"]
    april_mtime = (metrics_dir / "metrics_2024-04.csv").stat().st_mtime_ns
    assert refresh_months(trips, site, since=cutoff) == ["2024-05"]

    assert (
        metrics_dir / "metrics_2024-05.csv"
    ).read_text() == METRICS_HEADER + "A,2,0\nB,0,2\n"
    assert (metrics_dir / "metrics_2024-04.csv").stat().st_mtime_ns == april_mtime
    assert read_notified_objects(spark, site.queue).count() == 3
    assert not site.has_line_breaks(spark)


def test_station_name_with_line_break_is_quoted(spark, tmp_path):
    site = Site(str(tmp_path / "store"), "b", str(tmp_path / "queue"))
    publish_months(clean_trips(make_df(spark, [make_trip(start="two\nlines")])), site)
    published = (tmp_path / "store/b/metrics/metrics_2024-05.csv").read_text()
    assert published == METRICS_HEADER + '"two\nlines",1,0\nB,0,1\n'
    assert site.has_line_breaks(spark)


def test_monthly_part_files_are_merged_with_single_header(spark, tmp_path):
    parts = {
        f"b/period=2024-05/part-{index}.csv": f"\ufeff{HEADER_ONLY_CSV}A,{index}\n"
        for index in range(3)
    }
    source = write_files(
        tmp_path / "in", parts | {"b/_skipped_files/batch=1/part-0.parquet": "x"}
    )
    assert load_raw_zone(spark, source, f"{tmp_path}/store") == UploadReport(
        files_taken=1, files_skipped=0
    )
    assert read_files_recursively(tmp_path / "store") == {
        "b/raw/2024-05.csv": f"\ufeff{HEADER_ONLY_CSV}A,0\nA,1\nA,2\n".encode()
    }


def test_large_csv_chunks_are_concatenated_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_sinks, "LINES_PER_PIECE", 7)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    csv_sinks.write_csv_files(
        session.range(1), session.range(300), lit(f"file:{tmp_path}/ids.csv"), ["id"]
    )
    assert (tmp_path / "ids.csv").read_text().split() == [
        "id",
        *sorted(map(str, range(300))),
    ]


def test_object_store_prevents_path_traversal(spark, tmp_path):
    keys = [
        ("b", "../../escaped"),
        ("..", "x"),
        ("b", "a//b/"),
        ("b", "./..%/%"),
        ("b", "%41"),
    ]
    store = ObjectStore(spark, str(tmp_path / "store"))
    store.put(
        make_df(
            spark, [(*key, EPOCH, b"x") for key in keys], schemas.PACKED_OBJECTS_SCHEMA
        )
    )

    assert all(path.startswith("store/") for path in read_files_recursively(tmp_path))
    assert_rows_equal(store.objects().select("bucket", "object_key"), keys)
    write_files(tmp_path, {"outside": "x"})
    invalid_keys = [
        ("b", "../../outside"),
        ("b", "a"),
        ("b", "nul\0"),
        ("b", "x" * 5000),
        ("b", "%41/below"),
    ]
    requested_df = make_df(
        spark, keys + keys + invalid_keys, "bucket STRING, object_key STRING"
    )
    assert_rows_equal(store.lookup(requested_df).select("bucket", "object_key"), keys)


def test_packed_store_is_read_only(spark, tmp_path):
    with pytest.raises(ValueError, match="packed snapshot"):
        ObjectStore(spark, str(tmp_path / "store.parquet")).put(
            make_df(spark, [], schemas.PACKED_OBJECTS_SCHEMA)
        )
