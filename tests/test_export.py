import csv
import json
from datetime import date, datetime
from itertools import product

import pytest

from spokeflow import schemas
from spokeflow.jobs import export
from spokeflow.operators import puts
from spokeflow.operators.trips import clean_trips
from spokeflow.sources import json_lines
from tests.builders import (
    append_parquet,
    read_files_recursively,
    make_df,
    make_trip,
    write_files,
)
from tests.compare import assert_rows_equal

STATION_NAMES = [
    "Törö 🚲",
    ' padded, "quoted" ',
    " ",
    "NA",
    "null",
    "007",
    "#1",
    "back\\",
    "two\r\nlines",
    "tab\t\x01",
]


def test_export_writes_single_standard_csv_file_with_bom(spark, tmp_path):
    items = [
        (month, f"key {name}", name, 1, None)
        for name in [*STATION_NAMES, "", None]
        for month in ("may", "june")
    ]
    table_dir = append_parquet(tmp_path / "table", items, schemas.ITEMS_SCHEMA)
    output_path = (
        write_files(tmp_path / "out", {"bi.csv": "an earlier export"}) + "/bi.csv"
    )

    report = export.export_station_metrics(spark, table_dir, output_path)

    assert report.rows == 2 * len(STATION_NAMES)
    assert list(read_files_recursively(tmp_path / "out")) == ["bi.csv"]
    with open(output_path, encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    assert header == ["\ufeffstation_name", "departure_count", "return_count"]
    assert_rows_equal(rows, [(name, "1", "0") for name in STATION_NAMES] * 2)
    exported_df = export.read_station_export(
        spark, output_path, multi_line=report.multi_line
    )
    assert_rows_equal(exported_df, [(name, 1, 0) for name in STATION_NAMES] * 2)


@pytest.mark.parametrize("letters", ['a ,"\\#\t\r\0\ufeff', 'a ,"\\\r\n'])
def test_export_round_trips_names_with_special_characters(spark, tmp_path, letters):
    names = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product(letters, repeat=length)
    ]
    table_dir = append_parquet(
        tmp_path / "table",
        [("may", name, name, 1, 2) for name in names],
        schemas.ITEMS_SCHEMA,
    )
    report = export.export_station_metrics(spark, table_dir, f"{tmp_path}/bi.csv")
    exported_df = export.read_station_export(
        spark, f"{tmp_path}/bi.csv", multi_line=report.multi_line
    )
    assert_rows_equal(exported_df, [(name, 1, 2) for name in names])


def test_export_writes_no_files_for_empty_table(spark, tmp_path):
    assert (
        export.export_station_metrics(
            spark, str(tmp_path / "table"), str(tmp_path / "bi.csv")
        ).rows
        == 0
    )
    assert not read_files_recursively(tmp_path)


def test_daily_export_writes_single_file_sorted_by_date_at_full_precision(
    spark, tmp_path
):
    rows = [
        make_trip(f"2024-05-{day:02}", distance=day / 3, speed=float("nan"))
        for day in range(31, 0, -1)
    ]
    export.export_daily_series(
        clean_trips(make_df(spark, rows)), str(tmp_path / "daily.csv")
    )

    header, *lines = (tmp_path / "daily.csv").read_text().splitlines()
    assert header == "date,avg_distance,avg_duration,avg_speed,avg_temperature"
    assert lines == sorted(lines)
    series = export.read_daily_export(spark, str(tmp_path / "daily.csv")).collect()
    assert series == [
        (date(2024, 5, day), day / 3, 300.0, None, 15.0) for day in range(1, 32)
    ]


def test_type_tagged_items_round_trip_through_json_lines(spark, tmp_path):
    items = [
        ("2024-05", f"key {name}", name, -5, None)
        for name in [*STATION_NAMES, "", None]
    ]
    json_lines.write_json_lines(
        puts.encode_items(make_df(spark, items, schemas.ITEMS_SCHEMA)),
        "item",
        str(tmp_path / "d"),
    )

    lines_df = json_lines.read_item_lines(spark, str(tmp_path / "d"))
    assert_rows_equal(puts.decode_items(lines_df).select(*schemas.ITEM_COLUMNS), items)
    for (line,) in lines_df.collect():
        assert line == json.dumps(
            json.loads(line), ensure_ascii=False, separators=(",", ":")
        )


def test_put_log_preserves_malformed_items_and_microseconds(spark, tmp_path):
    # The malformed items are synthetic test data.
    rows = [
        (1, datetime(2024, 3, 31, 2, 30, 0, 123_456), '{"cut\n'),
        (2, datetime(2024, 1, 1), None),
    ]
    json_lines.write_put_log(
        make_df(spark, rows, schemas.PUTS_SCHEMA), str(tmp_path / "log")
    )
    assert_rows_equal(json_lines.read_put_log(spark, str(tmp_path / "log")), rows)
