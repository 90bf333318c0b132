"""Convert legacy ARC archives (versions 1 and 2) to WARC.

An ARC record consists of a header line, a block of the declared length, and a line feed. The first
record in a file specifies the version, which determines the header fields. Each record is converted to
a WARC record with a synthesised identifier, timestamp, type and digests.

Conversion takes two passes. The first indexes the records so that Spark can find duplicate payloads
across all archives. The second writes one WARC per file, with a revisit record for each duplicate.
Each archive's revisit list is staged in shared scratch storage, so archive content is never shuffled.
"""

import hashlib
import ipaddress
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from gzip import BadGzipFile
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    to_json,
)

from spokeflow.hot_keys import salted_lookup_join
from spokeflow.llm.tasks import map_blocks
from spokeflow.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    format_record,
    to_column_batches,
    open_archive_stream,
    parse_fields,
    read_up_to,
    format_sha1_digest,
    split_http,
)
from spokeflow.paths import qualify_path
from spokeflow.scratch import discard, materialize, create_scratch_folder
from spokeflow.sources.blobs import read_bytes
from spokeflow.sources.files import copy_files

# Both versions start with URL, IP address, date and content type, and end with the length. Version 2 adds result
# code, checksum, location, offset and file name in between. Old crawlers left spaces in URLs and content types.
_LEADING_FIELDS_PATTERN = (
    rb"(?P<url>.+?) (?P<address>\S+) (?P<date>\d{12,17}) (?P<content_type>.*?)"
)
_HEADER_PATTERNS = {
    b"1": re.compile(_LEADING_FIELDS_PATTERN + rb" (?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _LEADING_FIELDS_PATTERN + rb" \S+ \S+ \S+ \d+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
_VERSION_BLOCK_PREFIX = b"filedesc://"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = (
    "archive STRING, offset BIGINT, problem STRING, record_id STRING, record_type STRING, url STRING, date STRING, "
    "http_headers MAP<STRING, STRING>, payload_bytes BIGINT, payload_sha256 BINARY"
)


@dataclass(frozen=True)
class ArcRecord:
    """A parsed record, or a parse error (``problem``), at an ``offset`` in the decompressed file."""

    offset: int
    problem: str | None = None
    record_type: str | None = None
    url: str | None = None
    address: str | None = None
    date: str | None = None
    content_type: str | None = None
    block: bytes = b""

    def record_id(self, archive: str) -> str:
        """Return a deterministic WARC record ID."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive} {self.offset} {self.date} {self.url}').urn}>"


def convert_arc(
    files: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert each (``archive``, ``content``) row to ``<output_dir>/<archive>.warc.gz``.

    HTTP captures become ``response`` records, other captures ``resource``, and the version block ``metadata``. Responses
    with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first is kept and the rest become
    ``revisit`` records. They are ordered by ascending ``precedence`` (an expression over ``url``, ``date`` and
    ``http_headers``, defaulting to the date), then archive and offset. Each file is written atomically and deterministically.

    Returns the ``archive``, ``offset`` and ``problem`` of each conversion failure. Parsing resumes at the next valid
    header line. Null or empty content produces an empty file, a null archive name defaults to the content digest,
    and rows that share a name must have identical content.
    """
    spark = files.sparkSession
    archive_name = coalesce("archive", sha2("content", 256), lit("empty"))
    files = files.select(archive_name.alias("archive"), "content")
    indexed = map_blocks(
        files,
        lambda **file: to_column_batches(_build_index_rows(**file)),
        _INDEX_SCHEMA,
    )
    ranked = indexed.withColumn(
        "precedence", col("date") if precedence is None else precedence
    )
    index = materialize(ranked.drop("http_headers"))

    revisit_list_path = concat(
        lit(f"{qualify_path(spark, create_scratch_folder(spark, 'revisits'))}/"),
        sha2("archive", 256),
    )
    discard(
        copy_files(_build_revisit_lists(index, min_revisit_bytes), revisit_list_path)
    )
    converted = map_blocks(
        files.withColumn("revisit_list", revisit_list_path),
        _convert_archive,
        "archive STRING, content BINARY",
    )
    sanitized_name = regexp_replace("archive", r"(?<![^/])\.\.(?=/)", "%2E%2E")
    output_path = concat(
        lit(f"{qualify_path(spark, output_dir)}/"), sanitized_name, lit(".warc.gz")
    )
    discard(copy_files(converted, output_path))
    return index.filter(col("problem").isNotNull()).select(
        "archive", "offset", "problem"
    )


def parse_arc(content: bytes | None) -> Iterator[ArcRecord]:
    """Yield the records of a plain or gzipped ARC file, with one error record per corrupt section."""
    stream = open_archive_stream(content)
    header_pattern = _HEADER_PATTERNS[b"1"]
    offset = 0
    is_resyncing = False
    try:
        while line := stream.readline():
            if line.strip():
                # The version is unknown until its block is read, but the v1 pattern matches that header in both versions.
                pattern = (
                    _HEADER_PATTERNS[b"1"]
                    if line.startswith(_VERSION_BLOCK_PREFIX)
                    else header_pattern
                )
                record = _read_record(stream, offset, pattern.fullmatch(line))
                if record.record_type == "metadata":
                    header_pattern = _HEADER_PATTERNS[record.block[:1]]
                if not (is_resyncing and record.problem == "bad_header"):
                    yield record
                is_resyncing = record.problem is not None
            offset = stream.tell()
    except (EOFError, BadGzipFile, zlib.error):
        yield ArcRecord(offset, "bad_compression")


def _read_record(stream: BinaryIO, offset: int, fields: re.Match | None) -> ArcRecord:
    if not fields or not (date := _format_warc_date(fields["date"].decode())):
        return ArcRecord(offset, "bad_header")
    block = read_up_to(stream, int(fields["length"]))
    is_version_block = (
        fields["url"].startswith(_VERSION_BLOCK_PREFIX)
        and block[:2].strip() in _HEADER_PATTERNS
    )
    # Writers disagree on whether the version block's length includes the trailing line feed.
    if len(block) < int(fields["length"]) or not (
        is_version_block or stream.read(1) in (b"\n", b"")
    ):
        stream.seek(offset + len(fields.string))
        return ArcRecord(offset, "wrong_length")
    return ArcRecord(
        offset,
        record_type=(
            "metadata"
            if is_version_block
            else "response" if block.startswith(b"HTTP/") else "resource"
        ),
        url=quote(fields["url"], _URI_PUNCTUATION),
        address=_parse_ip_address(fields["address"].decode("latin-1")),
        date=date,
        content_type=(
            "text/plain"
            if is_version_block
            else fields["content_type"].decode("latin-1")
        ),
        block=block,
    )


def _format_warc_date(digits: str) -> str | None:
    """Convert a UTC ``yyyyMMddHHmm[ss]`` timestamp to ISO 8601, or return None if it is invalid."""
    try:
        return (
            datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}").isoformat() + "Z"
        )
    except ValueError:
        return None


def _parse_ip_address(text: str) -> str | None:
    try:
        return None if ipaddress.ip_address(text).is_unspecified else text
    except ValueError:
        return None


def _build_index_rows(archive: str, content: bytes | None) -> Iterator[dict]:
    for record in parse_arc(content):
        http_head, payload = split_http(record.block)
        yield {
            "archive": archive,
            **{
                name: getattr(record, name)
                for name in ("offset", "problem", "record_type", "url", "date")
            },
            "record_id": record.record_id(archive),
            "http_headers": parse_fields(http_head),
            "payload_bytes": len(payload),
            "payload_sha256": hashlib.sha256(payload).digest(),
        }


def _build_revisit_lists(index: DataFrame, min_bytes: int) -> DataFrame:
    """Build a JSON list per archive of each duplicate's offset and original record, matching payloads by SHA-256."""
    responses = index.filter(
        (col("record_type") == "response") & (col("payload_bytes") >= min_bytes)
    )
    original = min_by(
        struct("record_id", "url", "date"), struct("precedence", "archive", "offset")
    )
    payload_groups = responses.groupBy("payload_sha256").agg(
        original.alias("original"), count("*").alias("copies")
    )
    locations = responses.select("payload_sha256", "record_id", "archive", "offset")
    with_originals = salted_lookup_join(
        locations,
        payload_groups.filter(col("copies") > 1),
        "payload_sha256",
        "record_id",
    )
    duplicates = with_originals.filter(col("record_id") != col("original.record_id"))
    revisits = duplicates.select(
        "archive", struct("offset", "original.*").alias("revisit")
    )
    per_archive = revisits.unionByName(
        index.select("archive"), allowMissingColumns=True
    ).groupBy("archive")
    return per_archive.agg(
        to_json(collect_list("revisit")).cast("binary").alias("content")
    )


def _convert_archive(
    archive: str, content: bytes | None, revisit_list: str
) -> Iterator[dict]:
    @cache
    def load_originals() -> dict[int, dict]:
        return {
            revisit["offset"]: revisit
            for revisit in json.loads(read_bytes(revisit_list))
        }

    valid_records = (record for record in parse_arc(content) if not record.problem)
    warc_records = (
        _build_warc_record(archive, record, load_originals().get(record.offset))
        for record in valid_records
    )
    yield {"archive": [archive], "content": [b"".join(warc_records)]}


def _build_warc_record(archive: str, record: ArcRecord, original: dict | None) -> bytes:
    http_head, payload = split_http(record.block)
    headers = {
        "WARC-Type": "revisit" if original else record.record_type,
        "WARC-Record-ID": record.record_id(archive),
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.address,
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE if http_head else record.content_type
        ),
    }
    if not original:
        return format_record(headers, record.block)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return format_record(headers | revisit_headers, http_head)
