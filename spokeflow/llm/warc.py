"""WARC archives (ISO 28500): serializing records and parsing files into rows.

Each archive is a row with ``archive`` (a relative path) and ``content``. A task holds one compressed file
at a time and decompresses it record by record.
"""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from spokeflow.llm.tasks import map_blocks
from spokeflow.paths import escape_glob, qualify_path

HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_RECORDS_SCHEMA = "archive STRING, headers MAP<STRING, STRING>, http_headers MAP<STRING, STRING>, payload BINARY, is_intact BOOLEAN"


def open_archives(
    spark: SparkSession, directory: str, pattern: str = "*.{arc,warc}{,.gz}"
) -> DataFrame:
    """Recursively load files matching ``pattern`` with Spark's ``binaryFile`` source. Each must be under 2 GB."""
    root = qualify_path(spark, directory)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(escape_glob(root)).select(
        substr("path", lit(len(root) + 2)).alias("archive"), "content"
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Return each record's ``archive``, ``headers``, ``http_headers`` and ``payload``, with header names lowercased.

    ``is_intact`` indicates whether the block matches its declared length and, if present, its SHA-1 digest.
    """
    return map_blocks(
        files.select("archive", "content"),
        lambda **file: to_column_batches(_parse_records(**file)),
        _RECORDS_SCHEMA,
    )


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, adding its length and block digest. Null headers are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in fields.items()
        if value is not None
    ]
    return gzip.compress(
        "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n",
        1,
        mtime=0,
    )


def format_sha1_digest(data: bytes) -> str:
    """Return the Base32 SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header section and payload. Any other block is treated entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = match.end() if (match := _HEADER_END_PATTERN.search(block)) else len(block)
    return block[:end], block[end:]


def parse_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines after the start line, keyed by lowercase name. Duplicates keep the last value."""
    unfolded = re.sub(rb"\r?\n[ \t]+", b" ", raw_headers)
    parts = (
        line.decode(errors="replace").partition(":")
        for line in unfolded.splitlines()[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }


def open_archive_stream(content: bytes | None) -> BinaryIO:
    """Open an archive's bytes as a stream, decompressing them if gzipped. Null is treated as empty."""
    stream = io.BytesIO(content or b"")
    return (
        gzip.GzipFile(fileobj=stream)
        if content and content.startswith(b"\x1f\x8b")
        else stream
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length does not trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def to_column_batches(rows: Iterable[dict]) -> Iterator[dict]:
    """Convert rows to columnar batches of a few megabytes each."""
    columns, buffered_bytes = {}, 0
    for row in rows:
        for name, value in row.items():
            columns.setdefault(name, []).append(value)
        if (
            buffered_bytes := buffered_bytes + _ROW_BYTES + len(row.get("payload", b""))
        ) >= _BATCH_BYTES:
            yield columns
            columns, buffered_bytes = {}, 0
    if columns:
        yield columns


def _parse_records(archive: str, content: bytes | None) -> Iterator[dict]:
    stream = open_archive_stream(content)
    while raw_headers := stream.readline():
        if not raw_headers.startswith(b"WARC/"):
            continue
        while (line := stream.readline()).strip():
            raw_headers += line
        headers = parse_fields(raw_headers)
        declared_length = headers.get("content-length", "")
        block = read_up_to(
            stream, int(declared_length) if declared_length.isdecimal() else 0
        )
        digest = headers.get("warc-block-digest", "")
        is_http = headers.get("content-type", "").startswith("application/http")
        raw_http_headers, payload = split_http(block) if is_http else (b"", block)
        yield {
            "archive": archive,
            "headers": headers,
            "http_headers": parse_fields(raw_http_headers),
            "payload": payload,
            "is_intact": declared_length == str(len(block))
            and (digest[:5] != "sha1:" or digest == format_sha1_digest(block)),
        }
