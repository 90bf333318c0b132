"""Test the CSV reader against Python's csv module on packed and individual files, read whole and line by line."""

import csv
import io
import random
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import concat, lit, spark_partition_id

from spokeflow.sources import csv_files, files
from spokeflow.sources.csv_files import inspect_csv, read_rows
from spokeflow.sources.files import open_folder
from tests.builders import read_files_recursively, pack_files, write_files
from tests.compare import assert_rows_equal

COLUMNS = ["a", "b", "ä", "d.e"]


@pytest.fixture(params=["packed", "loose", "packed and large", "loose and large"])
def open_files(request, spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LINES_PER_BATCH", 3)
    if request.param.endswith("large"):
        monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 10)
    store = pack_files if request.param.startswith("packed") else write_files
    return lambda contents: open_folder(spark, store(tmp_path / "in", contents))


def make_random_csv(rng: random.Random) -> bytes:
    """Generate CSV content with random quoting, line endings, encoding and ragged rows."""
    header = rng.sample(COLUMNS, rng.randint(1, 4))
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(line_end * rng.choice([0, 0, 9]))
    writer.writerow(header)
    for _ in range(rng.randint(0, 9)):
        num_fields = rng.choices(
            [len(header), len(header) - 1, len(header) + 1], [20, 4, 1]
        )[0]
        writer.writerow(
            "".join(rng.choices('x7 ,""\\#ö\t', k=rng.randint(0, 5)))
            for _ in range(num_fields)
        )
    content = buffer.getvalue().removesuffix(rng.choice(["", line_end]))
    return content.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))


def parse_csv(content: bytes) -> tuple[bool, list[list[str]]]:
    try:
        is_utf8, text = True, content.decode("utf-8-sig")
    except UnicodeDecodeError:
        is_utf8, text = False, content.decode("latin-1")
    return is_utf8, [row for row in csv.reader(io.StringIO(text)) if row]


def test_matches_python_csv_module(open_files):
    rng = random.Random(0)
    contents = {f"{i}.csv": make_random_csv(rng) for i in range(300)}
    expected_metadata, expected_rows = [], []
    for name, content in contents.items():
        is_utf8, (header, *data_rows) = parse_csv(content)
        if any(len(row) > len(header) for row in data_rows):
            expected_metadata.append((name, header, is_utf8, "long_row", None))
            continue
        expected_metadata.append((name, header, is_utf8, None, len(data_rows)))
        expected_rows += [
            (name, *[dict(zip(header, row)).get(column) or None for column in COLUMNS])
            for row in data_rows
        ]

    inspected_df = inspect_csv(open_files(contents), latin1_fallback=True)
    assert_rows_equal(
        inspected_df.select("file_path", "header", "is_utf8", "problem", "data_rows"),
        expected_metadata,
    )
    assert_rows_equal(read_rows(inspected_df, COLUMNS, ["file_path"]), expected_rows)


def test_invalid_utf8_byte_at_end_triggers_latin1_fallback_for_whole_file(open_files):
    files_df = open_files({"x.csv": "ä\nö\nplain\nplain\n".encode() + b"\xf6\n"})
    assert_rows_equal(
        read_rows(inspect_csv(files_df, True), ["Ã¤"]),
        [("Ã¶",), ("plain",), ("plain",), ("ö",)],
    )
    assert_rows_equal(inspect_csv(files_df).select("problem"), [("not_utf8",)])


def test_keep_empty_emits_one_null_row_per_file_without_rows(open_files):
    contents = {
        "empty": "",
        "blank": "\ufeff\r\n\n",
        "header": "a,long name",
        "long": "a\n1,23456789",
    }
    inspected_df = inspect_csv(
        open_files(contents | {"filled": "a,long name\n123456789"})
    )
    assert_rows_equal(read_rows(inspected_df, ["a"]), [("123456789",)])
    assert_rows_equal(
        read_rows(inspected_df, ["a"], ["file_path", "problem"], keep_empty=True),
        [
            ("empty", "no_header", None),
            ("blank", "no_header", None),
            ("header", None, None),
            ("long", "long_row", None),
            ("filled", None, "123456789"),
        ],
    )


def test_parses_unbalanced_quotes_and_very_long_fields(open_files):
    long_text = 'say "x", ' * 300
    escaped_text = long_text.replace('"', '""')
    inspected_df = inspect_csv(
        open_files({"x": f'a,b\n5" bolt,"open\n"{escaped_text}",in\rside\n'})
    )
    assert_rows_equal(
        read_rows(inspected_df, ["a", "b"]),
        [('5" bolt', "open"), (long_text, "in\rside")],
    )


def test_multi_line_preserves_line_breaks_in_quoted_fields(open_files):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('x,"\r\n', repeat=length)
    ]
    rows = list(zip(texts, reversed(texts)))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b"), *rows])
    files_df = open_files({"x": buffer.getvalue(), "stray": 'a,b\n\n5" bolt,1\n"open'})
    expected = [*rows, ('5" bolt', "1"), ("open", None)]
    assert_rows_equal(
        read_rows(inspect_csv(files_df, multi_line=True), ["a", "b"]), expected
    )


def test_collects_extra_columns_into_map(open_files):
    inspected_df = inspect_csv(open_files({"x": "z,a,y\n1,2\n", "y": "a\n3\n"}))
    assert_rows_equal(
        read_rows(inspected_df, ["a"], rest="rest"),
        [("2", {"y": None, "z": "1"}), ("3", {})],
    )


def test_inspected_files_can_be_copied_or_materialized(open_files, tmp_path):
    contents = {"small": b"a\n1", "large": b"\xef\xbb\xbfa\r\n2\r\n3\r\n"}
    inspected_df = inspect_csv(open_files(contents))
    files.copy_files(inspected_df, concat(lit(f"file:{tmp_path}/out/"), "file_path"))
    assert read_files_recursively(tmp_path / "out") == contents
    assert_rows_equal(
        read_rows(csv_files.materialize_files(inspected_df), ["a"]), zip("123")
    )


def test_listing_includes_hidden_empty_and_nested_files(spark, tmp_path):
    names = [".hidden", "_under", "a [1]*:%20.csv", "sub/deep/x.csv"]
    folder = write_files(tmp_path, dict.fromkeys(names, ""))
    assert_rows_equal(open_folder(spark, folder).select("file_path"), zip(names))
    assert_rows_equal(
        open_folder(spark, folder, deep=False).select("file_path"), zip(names[:3])
    )
    assert open_folder(spark, f"{folder}/missing").isEmpty()


def test_read_fails_if_file_changes_after_inspection(spark, tmp_path):
    inspected_df = inspect_csv(
        open_folder(spark, write_files(tmp_path, {"x": "a\n1\n"}))
    )
    write_files(tmp_path, {"x": "a\n1,2\n"})
    with pytest.raises(SparkRuntimeException, match="changed while it was being read"):
        read_rows(inspected_df, ["a"]).collect()


@pytest.mark.parametrize("store", [write_files, pack_files])
def test_large_file_is_split_across_partitions_and_keeps_rows_equal_to_header(
    spark, tmp_path, monkeypatch, store
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 150)
    values = ["a" if i % 50 == 0 else f"ö{i}" for i in range(200)]
    content = "\ufeff" + "\r\n" * 100 + "\r\n".join(["a", *values])
    files_df = open_folder(
        session,
        store(tmp_path / "in", {"100% + [1] ä.csv": content, "small": "a\nlast"}),
    )
    rows_df = read_rows(inspect_csv(files_df), ["a"])
    assert_rows_equal(rows_df, zip([*values, "last"]))
    assert rows_df.select(spark_partition_id()).distinct().count() > 5
    assert "Arrow" not in rows_df._jdf.queryExecution().executedPlan().toString()


def test_listing_excludes_partially_written_files(spark, tmp_path):
    assert open_folder(spark, write_files(tmp_path, {".0.unfinished": "x"})).isEmpty()
