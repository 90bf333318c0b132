"""File DataFrames: one row per file, filtered and joined like any other DataFrame.

Every job supports two storage types:

* *loose* files in a folder: the row has ``uri`` and ``size``, and Spark's data sources read the bytes lazily;
* files *packed* in a Parquet table, which avoids the small files problem: the row has ``content``.

A location ending in ``.parquet`` is a packed table. Any other location is a folder.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sha2,
    struct,
    substr,
    substring,
    to_json,
    url_decode,
    when,
    xxhash64,
)

from spokeflow import schemas
from spokeflow.functions.times import to_utc_timestamp_ntz
from spokeflow.paths import escape_glob, qualify_path
from spokeflow.scratch import materialize, create_scratch_folder
from spokeflow.session import task_count
from spokeflow.sources import blobs
from spokeflow.sources.listing import list_files
from spokeflow.sources.tables import create_file_stream_reader, stream_table

Transform = Callable[[DataFrame], DataFrame]

_MAX_BROADCAST_FILES = 200_000
# File names that Spark treats as hidden or that are invalid in a Hadoop path.
_UNREADABLE_NAME_PATTERN = r"/([._][^/]*|[^/]*:[^/]*|[^/]*\._COPYING_)$"


def is_packed_location(location: str) -> bool:
    """Return whether the location is a packed Parquet table rather than a folder of files."""
    return location.rstrip("/").endswith(".parquet")


def transform_by_storage_type(
    files: DataFrame, packed: Transform, loose: Transform
) -> DataFrame:
    """Apply separate transformations to packed and loose files and union the results."""
    if "uri" not in files.columns:
        return packed(files)
    if "content" not in files.columns:
        return loose(files)
    is_loose = col("uri").isNotNull()
    loose_result = loose(files.filter(is_loose).drop("content"))
    return packed(files.filter(~is_loose)).unionByName(
        loose_result, allowMissingColumns=True
    )


def open_folder(spark: SparkSession, location: str, deep: bool = True) -> DataFrame:
    """Return all files at the location, including hidden and empty ones, keyed by relative ``file_path``.

    ``deep=False`` excludes files in subfolders.
    """
    if is_packed_location(location):
        files = spark.read.schema(schemas.PACKED_FOLDER_SCHEMA).parquet(location)
        return files if deep else files.filter(~col("file_path").contains("/"))
    root = qualify_path(spark, location)
    return list_files(spark, root, deep).withColumn("file_path", relative_path(root))


def watch_folder(spark: SparkSession, location: str) -> DataFrame:
    """Stream new files at the location, keyed by relative ``file_path``."""
    if is_packed_location(location):
        return stream_table(spark, location, schemas.PACKED_FOLDER_SCHEMA)
    root = qualify_path(spark, location)
    return watch_files(spark, escape_glob(root)).withColumn(
        "file_path", relative_path(root)
    )


def watch_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream metadata for new files under the folders matching a glob pattern, without reading content.

    Spark's file source skips empty files and names that start with ``.`` or ``_``.
    """
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    reader = (
        create_file_stream_reader(spark, schema)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    return reader.load(pattern).select(
        col("path").alias("uri"),
        col("length").alias("size"),
        to_utc_timestamp_ntz(col("modificationTime")).alias("modified_at"),
    )


def listing_fingerprint() -> Column:
    """Return an aggregate hash that changes when a file in the listing is added, modified or removed."""
    return F.hex(coalesce(bit_xor(xxhash64("file_path", "modified_at")), lit(0)))


def relative_path(root: str) -> Column:
    """Return ``uri`` relative to a fully qualified root."""
    return substr(col("uri"), lit(len(root) + 2))


def split_by_size(
    files: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into packed files of at most ``max_bytes`` and larger loose files (``None`` if there are none)."""
    if "content" in files.columns:
        is_large = octet_length("content") > max_bytes
        if files.filter(is_large).isEmpty():
            return files, None
        large_files = files.filter(is_large).withColumn(
            "size", octet_length("content").cast("bigint")
        )
        return files.filter(~is_large), _copy_to_scratch(large_files)

    sizes = _collect_file_sizes(files)
    if any(re.search(_UNREADABLE_NAME_PATTERN, uri) for uri in sizes):
        has_unreadable_name = col("uri").rlike(_UNREADABLE_NAME_PATTERN)
        files = files.filter(~has_unreadable_name).unionByName(
            _copy_to_scratch(files.filter(has_unreadable_name))
        )
        sizes = _collect_file_sizes(files)
    metadata = broadcast(files) if len(sizes) <= _MAX_BROADCAST_FILES else files
    scan = _scan(
        files.sparkSession,
        "binaryFile",
        [uri for uri, size in sizes.items() if 0 < size <= max_bytes],
    )
    non_empty_files = scan.select(col("path").alias("uri"), "length", "content").join(
        metadata, "uri"
    )
    non_empty_files = non_empty_files.withColumn(
        "content", _require_unchanged_size(col("content"))
    ).drop("length")
    small_files = non_empty_files.unionByName(
        files.filter(col("size") == 0).withColumn("content", lit(b""))
    ).drop("uri", "size")
    return small_files, (
        files.filter(col("size") > max_bytes)
        if max(sizes.values(), default=0) > max_bytes
        else None
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Read large loose files into one row per non-empty binary ``line``, keeping each file's columns.

    Spark splits each file across tasks. ``position`` orders a file's lines, but only within a single query.
    """
    sizes = _collect_file_sizes(files)
    line = col("value").cast("binary")
    has_carriage_return = (substring(line, -1, 1) == b"\r").cast("int")
    lines = _scan(files.sparkSession, "text", list(sizes)).select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias("uri"),
        col("_metadata.file_size").alias("length"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "position"
        ),
        substring(line, 1, octet_length(line) - has_carriage_return).alias("line"),
    )
    metadata = broadcast(files) if len(sizes) <= _MAX_BROADCAST_FILES else files
    return (
        lines.filter(col("line") != b"")
        .join(metadata, "uri")
        .withColumn("line", _require_unchanged_size(col("line")))
    )


def copy_files(files: DataFrame, target: Column) -> DataFrame:
    """Copy each file byte for byte, overwriting its target, and return each written ``uri``."""
    files_to_copy = transform_by_storage_type(
        files.withColumn("target", target),
        packed=lambda df: df.select("target", "content"),
        loose=lambda df: _repartition_by_key(df.select("target", "uri"), "target"),
    )
    return materialize(files_to_copy.mapInArrow(blobs.write_files, "uri STRING"))


def assemble_files(parts: DataFrame, one_header: bool = False) -> DataFrame:
    """Concatenate parts in ``piece_no`` order into one file per ``target`` and return each written ``uri``.

    Each part comes from ``content``, or else from the file at ``uri``. With ``one_header``, only the first such
    file keeps its header line. Each output is written sequentially, so callers should aggregate and format
    upstream and use this step only to copy bytes.
    """
    sort_columns = [
        name for name in ("target", "piece_no", "uri") if name in parts.columns
    ]
    sorted_parts = (
        _repartition_by_key(parts, "target")
        .sortWithinPartitions(*sort_columns)
        .drop("piece_no")
    )
    return materialize(
        sorted_parts.mapInArrow(
            partial(blobs.write_pieces, one_header=one_header), "uri STRING"
        )
    )


def _collect_file_sizes(files: DataFrame) -> dict[str, int]:
    """Collect file sizes by URI to the driver, since Spark's readers need the paths before a job starts."""
    return dict(files.select("uri", "size").collect())


def _scan(spark: SparkSession, file_format: str, uris: Sequence[str]) -> DataFrame:
    reader = spark.read.format(file_format).options(
        recursiveFileLookup=True, lineSep="\n"
    )
    return reader.load([escape_glob(uri) for uri in uris])


def _require_unchanged_size(value: Column) -> Column:
    message = concat("uri", lit(" changed while it was being read; run the job again"))
    return when(col("length") == col("size"), value).otherwise(raise_error(message))


def _copy_to_scratch(files: DataFrame) -> DataFrame:
    """Copy files to scratch space and return them as loose files, preserving their other columns."""
    spark = files.sparkSession
    metadata = files.drop("content")
    folder = qualify_path(spark, create_scratch_folder(spark, "copies"))
    uri = concat(lit(f"{folder}/"), sha2(to_json(struct(*metadata.columns)), 256))
    copy_files(files, uri)
    return materialize(metadata.withColumn("uri", uri))


def _repartition_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    # These rows are tiny but trigger heavy I/O, so set the partition count explicitly to prevent AQE coalescing.
    return df.repartition(task_count(df.sparkSession), *key_columns)
