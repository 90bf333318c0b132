import gzip

from spokeflow.llm.arc import convert_arc, parse_arc
from spokeflow.llm.warc import open_archives, read_warc
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_df_with_conflicting_columns

FILES_SCHEMA = "archive STRING, content BINARY"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made\r\n up\r\n\r\n"


def make_arc_records(version: int, *captures: tuple[str, str, bytes]) -> list[bytes]:
    """Build the records of a synthetic ARC file from (URL, date, content) captures."""
    v2_fields = " 200 - - 0 made-up.arc" if version == 2 else ""
    entries = [
        (
            "filedesc://made-up.arc",
            "19960923142103",
            f"{version} 0 Test\nURL ...\n".encode(),
        ),
        *captures,
    ]
    header_template = "{} 10.0.0.1 {} text/html{} {}\n"
    return [
        header_template.format(url, date, v2_fields, len(data)).encode() + data + b"\n"
        for url, date, data in entries
    ]


def test_parses_by_declared_length_and_supports_mixed_versions():
    nested_arc = b"".join(
        make_arc_records(2, ("http://inner/", "20000101000000", b"x"))
    )
    content = make_arc_records(
        1, ("http://a/with space", "199611041421", nested_arc)
    ) + make_arc_records(2, ("dns:b", "20010203040506", b""))
    captures = [
        record
        for record in parse_arc(b"".join(content))
        if record.record_type != "metadata"
    ]
    assert [
        (record.url, record.date, record.content_type, record.block)
        for record in captures
    ] == [
        ("http://a/with%20space", "1996-11-04T14:21:00Z", "text/html", nested_arc),
        ("dns:b", "2001-02-03T04:05:06Z", "text/html", b""),
    ]


def test_parsing_continues_after_corrupt_records():
    file_header, valid_record = make_arc_records(
        1, ("http://good/", "20000101000000", HTTP_HEADER)
    )
    bad_length_record = b"http://long/ 0 20000101000000 text/html 99999999999\nshort\n"
    bad_date_record = b"http://day/ 0 20000231000000 text/html 2\nab\n"
    records = parse_arc(
        file_header + bad_length_record + valid_record + bad_date_record + valid_record
    )
    expected = ["metadata", "wrong_length", "response", "bad_header", "response"]
    assert [record.problem or record.record_type for record in records] == expected
    *_, truncated_record = parse_arc(
        gzip.compress(file_header) + gzip.compress(valid_record)[:30]
    )
    assert truncated_record.problem == "bad_compression"


def test_round_trip_with_revisits_across_files(spark, tmp_path):
    page = "<p>ä</p>\r\n\r\nWARC/1.1\r\n".encode()
    long_page = bytes(range(256)) * 30_000
    v1_records = make_arc_records(
        1,
        ("http://late/", "20020101000000", HTTP_HEADER + page),
        ("http://long/", "20020101000000", HTTP_HEADER + long_page),
    )
    v2_records = make_arc_records(
        2,
        ("http://early/", "20010101000000", HTTP_HEADER + page),
        ("ftp://file", "20000101000000", page),
    )
    v2_records += make_arc_records(
        2,
        ("http://empty/1", "20030101000000", HTTP_HEADER),
        ("http://empty/2", "20030101000000", HTTP_HEADER),
    )[1:]
    rows = [("old.arc", b"".join(v1_records))] * 2 + [
        ("../new.arc.gz", b"".join(map(gzip.compress, v2_records)))
    ]
    files_df = make_df_with_conflicting_columns(
        spark, [*rows, ("junk.arc", b"junk"), (None, None)], FILES_SCHEMA
    )
    output_dir = tmp_path / "out"

    assert_rows_equal(
        convert_arc(files_df, str(output_dir)), [("junk.arc", 0, "bad_header")]
    )
    records = read_warc(open_archives(spark, str(output_dir))).collect()
    by_url = {
        record.headers["warc-target-uri"]: record
        for record in records
        if record.headers["warc-type"] != "metadata"
    }
    assert {
        url: (record.headers["warc-type"], record.payload)
        for url, record in by_url.items()
    } == {
        "http://early/": ("response", page),
        "http://late/": ("revisit", b""),
        "http://long/": ("response", long_page),
        "http://empty/1": ("response", b""),
        "http://empty/2": ("revisit", b""),
        "ftp://file": ("resource", page),
    }
    original_headers = by_url["http://early/"].headers
    revisit_headers = by_url["http://late/"].headers
    assert (
        revisit_headers["warc-refers-to"],
        revisit_headers["warc-refers-to-date"],
    ) == (original_headers["warc-record-id"], "2001-01-01T00:00:00Z")
    assert (
        revisit_headers["warc-payload-digest"]
        == original_headers["warc-payload-digest"]
    )
    assert (
        by_url["http://empty/2"].headers["warc-payload-digest"]
        == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )
    assert by_url["http://late/"].http_headers == {"server": "made up"}
    assert all(record.is_intact for record in records)
    assert (
        len({record.headers["warc-record-id"] for record in records})
        == len(records)
        == 8
    )

    first_run_output = {path: path.read_bytes() for path in tmp_path.rglob("*.gz")}
    convert_arc(files_df.repartition(2), str(output_dir))
    assert {
        path: path.read_bytes() for path in output_dir.rglob("*.gz")
    } == first_run_output


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    content = b"".join(
        make_arc_records(
            1, *[("http://a/", "20000101000000", HTTP_HEADER + b"tiny")] * 2
        )
    )
    convert_arc(
        make_df_with_conflicting_columns(spark, [("a.arc", content)], FILES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=5,
    )
    assert (
        gzip.decompress((tmp_path / "a.arc.warc.gz").read_bytes()).count(
            b"WARC-Type: response\r\n"
        )
        == 2
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        convert_arc(
            make_df_with_conflicting_columns(spark, [], FILES_SCHEMA), str(tmp_path)
        ).count()
        == 0
    )
    assert read_warc(open_archives(spark, str(tmp_path))).count() == 0
