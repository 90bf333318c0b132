"""Access to the object store, whose buckets have a raw zone and a metrics zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    get,
    lit,
    pmod,
    regexp_replace,
    split,
    xxhash64,
)

from spokeflow import schemas
from spokeflow.functions.keys import METRICS_ZONE, RAW_ZONE, is_csv, is_metrics_key
from spokeflow.paths import escape_glob, qualify_path
from spokeflow.schemas import OBJECT_ID_COLUMNS
from spokeflow.sources.csv_sinks import write_csv_files
from spokeflow.sources.files import (
    copy_files,
    is_packed_location,
    relative_path,
    watch_files,
)
from spokeflow.sources.listing import find_files, list_files
from spokeflow.sources.tables import stream_table

# The segments "", "." and ".." are literal names in an object key. To prevent path traversal by keys from
# messages, escape them in paths by appending "%". Segments that would collide with the result are escaped too.
_SPECIAL_SEGMENT = r"(?<![^/])(\.{0,2}%*)(?![^/])"
_ESCAPED_SEGMENT = r"(?<![^/])(\.{0,2}%*)%(?![^/])"
_HASH_FILTER_BUCKETS = 1 << 23


class ObjectStore:
    """Objects at ``<location>/<bucket>/<object_key>``, or a read-only packed snapshot of them.

    Reads return file frames whose rows are named by ``bucket`` and ``object_key``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = qualify_path(spark, location)

    def objects(self, prefix: str = "") -> DataFrame:
        """Return the objects whose key starts with the prefix, across all buckets."""
        if is_packed_location(self.root):
            files = self.spark.read.schema(schemas.PACKED_OBJECTS_SCHEMA).parquet(
                self.root
            )
        else:
            files = self._named(
                list_files(self.spark, self.root, zone=prefix.partition("/")[0])
            )
        return files.filter(col("object_key").startswith(prefix))

    def raw_zone(self) -> DataFrame:
        """Return all objects under ``raw/``."""
        return self.objects(f"{RAW_ZONE}/")

    def metrics_zone(self) -> DataFrame:
        """Return all objects under ``metrics/``."""
        return self.objects(f"{METRICS_ZONE}/")

    def metrics_csv(self) -> DataFrame:
        """Return the CSV files under ``metrics/``."""
        return self.metrics_zone().filter(is_csv(col("object_key")))

    def first_csv(self, prefix: str) -> DataFrame:
        """Return the lexicographically first CSV key under the prefix for each bucket."""
        csv_files = self.objects(prefix).filter(is_csv(col("object_key")))
        return csv_files.groupBy("bucket").agg(F.min("object_key").alias("object_key"))

    def watch_metrics_zone(self) -> DataFrame:
        """Stream new objects under ``metrics/``."""
        if is_packed_location(self.root):
            files = stream_table(self.spark, self.root, schemas.PACKED_OBJECTS_SCHEMA)
        else:
            zone_glob = f"{escape_glob(self.root)}/*/{METRICS_ZONE}"
            files = self._named(watch_files(self.spark, zone_glob))
        return files.filter(is_metrics_key(col("object_key")))

    def lookup(self, object_ids: DataFrame, prefix: str = "") -> DataFrame:
        """Return the requested objects that exist and match the key prefix, without duplicates.

        No folders are listed. A packed store is prefiltered by the IDs' hash buckets to avoid shuffling unrelated
        content. The number of hash buckets is bounded, so they can be broadcast regardless of the number of IDs.
        """
        object_ids = (
            object_ids.filter(col("object_key").startswith(prefix))
            .select(*OBJECT_ID_COLUMNS)
            .distinct()
        )
        if is_packed_location(self.root):
            hash_bucket = pmod(xxhash64(*OBJECT_ID_COLUMNS), _HASH_FILTER_BUCKETS)
            hash_filter = broadcast(
                object_ids.select(hash_bucket.alias("wanted")).distinct()
            )
            candidates = self.objects(prefix).join(
                hash_filter, hash_bucket == col("wanted"), "left_semi"
            )
            return candidates.join(object_ids, list(OBJECT_ID_COLUMNS), "left_semi")
        return self._named(
            find_files(
                self.spark,
                self.root,
                [uri for (uri,) in object_ids.select(self._uri()).collect()],
            )
        )

    def put(self, files: DataFrame) -> DataFrame:
        """Write each file to its bucket and key, overwriting any existing object, and return the object IDs."""
        self._require_writable()
        return self._named(copy_files(files, self._uri())).select(*OBJECT_ID_COLUMNS)

    def put_csv(
        self, object_ids: DataFrame, rows: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Write the rows for each object ID to a CSV file with a header, and return the object IDs."""
        self._require_writable()
        return self._named(
            write_csv_files(object_ids, rows, self._uri(), columns)
        ).select(*OBJECT_ID_COLUMNS)

    def _uri(self) -> Column:
        path = regexp_replace(
            concat_ws("/", *OBJECT_ID_COLUMNS), _SPECIAL_SEGMENT, "$1%"
        )
        return concat(lit(f"{self.root}/"), path)

    def _named(self, files: DataFrame) -> DataFrame:
        bucket_and_key = split(
            regexp_replace(relative_path(self.root), _ESCAPED_SEGMENT, "$1"), "/", 2
        )
        return files.withColumns(
            {"bucket": get(bucket_and_key, 0), "object_key": get(bucket_and_key, 1)}
        )

    def _require_writable(self) -> None:
        if is_packed_location(self.root):
            raise ValueError(
                f"{self.root} is a packed snapshot and can't be written to"
            )
