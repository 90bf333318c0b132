import csv
import io
import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import from_json

from spokeflow.jobs import ingest
from spokeflow.jobs.ingest import ingest_trips
from spokeflow.operators.flow import station_flow
from spokeflow.schemas import PACKED_FOLDER_SCHEMA, TRIP_COLUMNS
from spokeflow.sources import csv_files
from spokeflow.sources.csv_files import inspect_csv, read_rows
from spokeflow.sources.files import open_folder
from spokeflow.sources.month_tables import read_month, read_month_csv
from tests.builders import (
    DROP_FOLDER,
    EPOCH,
    append_parquet,
    read_files_recursively,
    pack_files,
    write_files,
)
from tests.compare import assert_rows_equal


def extract_note():
    return from_json("extra", "note STRING")["note"]


def test_ingests_mixed_files_into_clean_month_partitions(spark, tmp_path):
    output = str(tmp_path / "out")
    report = ingest_trips(spark, write_files(tmp_path / "in", DROP_FOLDER), output)

    assert (report.files, report.files_skipped, report.rows_loaded) == (4, 2, 9)
    assert report.months == ["2020-05", "2020-06"]
    assert_rows_equal(
        station_flow(read_month_csv(spark, output, report.columns)),
        [
            ("2020-05", "Market", 3, 2),
            ("2020-05", "Törö", 0, 1),
            ("2020-05", 'Yard "A", east', 1, 0),
            ("2020-05", "Hill", 0, 1),
            ("2020-05", None, 1, 0),
            ("2020-05", None, 0, 1),
            ("2020-06", "Törö", 2, 0),
            ("2020-06", "Market", 0, 2),
        ],
    )
    skipped_df = spark.read.parquet(f"{output}/_skipped_files").drop("batch")
    assert_rows_equal(skipped_df, [("c.csv", "no_header"), ("d.csv", "long_row")])
    part_files = list((tmp_path / "out").glob("period=*/*.csv"))
    assert part_files and all(
        part_file.read_bytes().startswith(b"\xef\xbb\xbfdeparture,")
        for part_file in part_files
    )


def test_packed_drop_folder_is_read_once(spark, tmp_path, monkeypatch):
    source = pack_files(tmp_path / "in", DROP_FOLDER)
    files_read = spark.sparkContext.accumulator(0)

    def count_files(batches):
        for batch in batches:
            files_read.add(batch.num_rows)
            yield batch

    instrumented_df = open_folder(spark, source).mapInArrow(
        count_files, PACKED_FOLDER_SCHEMA
    )
    monkeypatch.setattr(ingest, "open_folder", lambda *_, **__: instrumented_df)
    assert ingest_trips(spark, source, f"{tmp_path}/out").rows_loaded == 9
    assert files_read.value == len(DROP_FOLDER)


@pytest.mark.parametrize("large_file_bytes", [10, 150, 10_000])
def test_packed_file_counts_are_independent_of_large_file_threshold(
    spark, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", large_file_bytes)
    source = pack_files(
        tmp_path / "in", DROP_FOLDER | {"b (copy).csv": DROP_FOLDER["b.csv"]}
    )
    report = ingest_trips(spark, source, f"{tmp_path}/out")

    assert (report.files, report.files_skipped, report.rows_loaded) == (5, 2, 11)
    counts_df = (
        read_month_csv(spark, f"{tmp_path}/out", report.columns)
        .groupBy("period")
        .count()
    )
    assert_rows_equal(counts_df, [("2020-05", 5), ("2020-06", 4)])
    skipped_df = spark.read.parquet(f"{tmp_path}/out/_skipped_files").drop("batch")
    assert_rows_equal(skipped_df, [("c.csv", "no_header"), ("d.csv", "long_row")])


@pytest.mark.parametrize("rows", [[], [("x.csv", EPOCH, None)]])
def test_handles_empty_packed_folder_and_null_content(spark, tmp_path, rows):
    report = ingest_trips(
        spark,
        append_parquet(tmp_path / "in.parquet", rows, PACKED_FOLDER_SCHEMA),
        f"{tmp_path}/out",
    )
    assert (report.files, report.files_skipped, report.rows_loaded) == (
        len(rows),
        len(rows),
        0,
    )


def test_overwrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    output = str(tmp_path / "out")
    ingest_trips(spark, write_files(tmp_path / "first", DROP_FOLDER), output)
    may_files = read_files_recursively(tmp_path / "out" / "period=2020-05")

    second_source = write_files(
        tmp_path / "second", {"x.csv": "departure,colour\n2020-06-09,red\n"}
    )
    for _ in range(2):
        ingest_trips(spark, second_source, output)
        counts_df = (
            read_month_csv(spark, output, TRIP_COLUMNS).groupBy("period").count()
        )
        assert_rows_equal(counts_df, [("2020-05", 5), ("2020-06", 1)])
    assert read_files_recursively(tmp_path / "out" / "period=2020-05") == may_files


@pytest.mark.parametrize("layout", ["csv", "single-csv"])
def test_unknown_columns_are_preserved_in_extra(spark, tmp_path, layout):
    content = ',Departure,Bike type (v2.1),Period,padded \n0,01.05.2020 08:00," 007, ""NA""",am, \n'
    source = write_files(tmp_path / "in", {"x.csv": content})
    ingest_trips(spark, source, str(tmp_path / "out"), ["dd.MM.yyyy HH:mm"], layout)

    [output_file] = (tmp_path / "out").rglob("*.csv")
    assert (output_file.name == "2020-05.csv") == (layout == "single-csv")
    header, (*trip_values, extra) = csv.reader(
        output_file.read_text("utf-8").splitlines()
    )
    assert header == ["\ufeffdeparture", *TRIP_COLUMNS[1:], "extra"]
    assert trip_values == ["2020-05-01 08:00:00", *[""] * 9]
    assert json.loads(extra) == {
        "": "0",
        "bike type (v2.1)": ' 007, "NA"',
        "padded ": " ",
        "period": "am",
    }


def test_preserves_values_across_thousands_of_distinct_columns(spark, tmp_path):
    names = [*(f"own {i}" for i in range(3000)), "extra"]
    contents = {
        f"{name}.csv": f"departure,{name}\n2020-05-01,{name}!\n" for name in names
    }
    contents["both.csv"] = (
        "departure,period,source_period\n2020-05-01,period!,source_period!\n"
    )
    report = ingest_trips(
        spark, pack_files(tmp_path / "in", contents), f"{tmp_path}/out"
    )
    extras = (
        read_month_csv(spark, f"{tmp_path}/out", report.columns)
        .select("extra")
        .collect()
    )
    values = [pair for (extra,) in extras for pair in json.loads(extra).items()]
    assert_rows_equal(
        values, [(name, f"{name}!") for name in [*names, "period", "source_period"]]
    )


@pytest.mark.parametrize("layout", ["csv", "single-csv"])
def test_arbitrary_text_round_trips_through_csv_output(spark, tmp_path, layout):
    rng, buffer = random.Random(0), io.StringIO()
    rows = [
        ["".join(rng.choices('a ,"\\#\t\r\0\ufeff', k=rng.randint(1, 4))) for _ in "ab"]
        for _ in range(3000)
    ]
    csv.writer(buffer).writerows(
        [["departure", "return_name", "note"], *[["2020-05-01", *row] for row in rows]]
    )
    output = str(tmp_path / "out")
    report = ingest_trips(
        spark,
        write_files(tmp_path / "in", {"x.csv": buffer.getvalue()}),
        output,
        layout=layout,
    )

    output_files = inspect_csv(
        open_folder(spark, output).filter("file_path LIKE '%.csv'")
    )
    assert_rows_equal(
        read_rows(output_files, ["return_name", "extra"]).select(
            "return_name", extract_note()
        ),
        rows,
    )
    if layout == "csv":
        assert_rows_equal(
            read_month_csv(spark, output, report.columns).select(
                "return_name", extract_note()
            ),
            rows,
        )


def test_multi_line_option_preserves_embedded_newlines(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"x.csv": 'departure,note\n2020-05-01,"flat\r\ntyre, again"\n'}
    )
    report = ingest_trips(spark, source, f"{tmp_path}/out", multi_line=True)
    trips_df = read_month_csv(spark, f"{tmp_path}/out", report.columns, multi_line=True)
    assert_rows_equal(trips_df.select(extract_note()), [("flat\r\ntyre, again",)])


def test_read_month_scans_only_requested_partition(spark, tmp_path):
    output = str(tmp_path / "out")
    ingest_trips(
        spark, write_files(tmp_path / "in", DROP_FOLDER), output, layout="parquet"
    )
    june_df = read_month(spark, output, "2020-06")
    for part_file in (tmp_path / "out" / "period=2020-05").glob("*.parquet"):
        part_file.write_text("made-up damage that any read of May would trip over")
    assert_rows_equal(
        june_df.select("departure", extract_note()), [(datetime(2020, 6, 1), "x")] * 2
    )


@pytest.mark.parametrize(
    "contents",
    [{}, {"x.csv": ""}, {"x.csv": "start,departure \n2020-05-01,2020-05-01\n"}],
)
def test_nothing_is_written_without_a_departure_column(
    spark, tmp_path, caplog, contents
):
    report = ingest_trips(
        spark, write_files(tmp_path / "in", contents), str(tmp_path / "out")
    )
    assert not report.months
    assert caplog.text.count("skipped x.csv: no_header") == report.files_skipped
    assert not (tmp_path / "out").exists()


def test_headers_that_differ_only_in_case_fail_the_job(spark, tmp_path):
    source = write_files(
        tmp_path / "in", DROP_FOLDER | {"x.csv": "departure,Note,NOTE\n"}
    )
    with pytest.raises(ValueError, match="x.csv has two columns"):
        ingest_trips(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejects_output_path_inside_input_path(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the input"):
        ingest_trips(spark, str(tmp_path), str(tmp_path / "months"))
