"""List file URIs, sizes and modification times through the Hadoop file systems that Spark uses.

Spark's file index skips empty and hidden files, which the jobs must report or read. As with that
index, the listing is held on the driver and folders are listed in parallel.
"""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from spokeflow.paths import hadoop_path
from spokeflow.sources.blobs import IN_PROGRESS_SUFFIX

_PARALLEL_REQUESTS = 8
_FIELDS = pa.schema(
    [("uri", pa.string()), ("size", pa.int64()), ("modified_at", pa.timestamp("us"))]
)
_SCHEMA = "uri STRING, size BIGINT, modified_at TIMESTAMP_NTZ"


class _ListingEntry(NamedTuple):
    """A file, or a folder if ``size`` is ``None``."""

    uri: str
    size: int | None = None
    modified_at: int | None = None


def list_files(
    spark: SparkSession, root: str, deep: bool = True, zone: str = ""
) -> DataFrame:
    """Return a snapshot listing of the files under a fully qualified root, or no rows if it is missing.

    In the root's immediate subfolders, only entries whose name starts with ``zone`` are visited.
    """
    file_system = _HadoopFileSystem(spark, root)
    files = []
    name_prefixes = iter(["", zone])
    folders = [root] if file_system.find(root) else []
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        while folders:
            listings = pool.map(
                partial(file_system.children, name_prefix=next(name_prefixes, "")),
                folders,
            )
            entries = [entry for listing in listings for entry in listing]
            files += [entry for entry in entries if entry.size is not None]
            folders = [entry.uri for entry in entries if deep and entry.size is None]
    return _create_listing_df(spark, files)


def find_files(spark: SparkSession, root: str, uris: Iterable[str]) -> DataFrame:
    """Look up URIs under a root and return the files that exist, without listing any folder."""
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        entries = pool.map(_HadoopFileSystem(spark, root).find, uris)
        return _create_listing_df(
            spark, [entry for entry in entries if entry and entry.size is not None]
        )


class _HadoopFileSystem:
    """Wrapper for a root's Hadoop file system. Caches JVM handles because each Py4J call is a round trip."""

    def __init__(self, spark: SparkSession, root: str):
        self._file_system, _ = hadoop_path(spark, root)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray

    def find(self, uri: str) -> _ListingEntry | None:
        jvm_path = self._path(uri)
        return (
            _entry_from_status(uri, self._file_system.getFileStatus(jvm_path))
            if self._file_system.exists(jvm_path)
            else None
        )

    def children(self, folder: str, name_prefix: str) -> list[_ListingEntry]:
        statuses = self._file_system.listStatus(self._path(folder))
        entries = []
        for index, uri in enumerate(
            self._as_sequence(self._paths_of(statuses)).mkString("\0").split("\0")
        ):
            name = uri.rpartition("/")[2]
            if (
                name
                and name.startswith(name_prefix)
                and not (name[0] == "." and name.endswith(IN_PROGRESS_SUFFIX))
            ):
                entries.append(_entry_from_status(uri, statuses[index]))
        return entries


def _entry_from_status(uri: str, status: JavaObject) -> _ListingEntry:
    return (
        _ListingEntry(uri)
        if status.isDirectory()
        else _ListingEntry(uri, status.getLen(), status.getModificationTime() * 1000)
    )


def _create_listing_df(spark: SparkSession, files: list[_ListingEntry]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in files], _FIELDS), _SCHEMA
    )
