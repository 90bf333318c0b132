"""A month-partitioned Parquet table with a unique key and upsert support."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, substring, when

from spokeflow import schemas
from spokeflow.frames import create_empty_df, latest_per_key, estimate_scan_bytes
from spokeflow.paths import (
    list_child_names,
    hadoop_path,
    read_metadata_file,
    write_metadata_file,
)
from spokeflow.scratch import materialize_with_metrics, scratch_scope
from spokeflow.session import task_count
from spokeflow.sources.tables import read_if_present, replacing_partitions

Version = Sequence[Column | str]

_ROWS_PER_TASK = 1_000_000
_STORED_ROW_BYTES = 20
_PENDING_NAME = "_pending"
_MONTHS_METADATA_FILE = "_months"
_END_MARKER = "end"


@dataclass(frozen=True)
class KeyedTable:
    """A table with a unique ``key``, partitioned by the ``yyyy-MM`` prefix of the ``time`` column.

    An upsert rewrites only the affected partitions. Partition overwrites are not atomic, so merged
    partitions are first staged under ``_pending``. If a run is interrupted after staging, readers see
    the staged data and the next upsert commits it. Concurrent writers are not supported.

    Unpartitioned Parquet tables can be read but not modified.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    time: str

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally pruning partitions to the given ``yyyy-MM`` months."""
        rows = self._scan(self.path)
        for staging_path, staged_months in self._interrupted():
            rows = rows.filter(~col("month").isin(staged_months)).union(
                self._scan(staging_path)
            )
        if months is not None:
            rows = rows.filter(col("month").isin(*months))
        return rows.drop("month")

    def upsert(self, rows: DataFrame, version: Version = ()) -> int:
        """Insert or fully replace rows, which must be unique by key, and return the input row count.

        Nothing is deleted, and missing columns are set to null. An existing row is kept only if its ``version``
        columns are greater than the incoming row's, which makes upserts idempotent and order-independent.
        """
        with scratch_scope(self.spark):
            updates, stats = materialize_with_metrics(
                rows, **self.extent(col(self.time))
            )
            self.merge(updates, version, **stats)
        return stats["row_count"]

    def extent(self, time: Column) -> dict[str, Column]:
        """Return the aggregates that :meth:`merge` requires: the distinct months of ``time`` and the row count."""
        return {"months": collect_set(_month_partition(time)), "row_count": count("*")}

    def merge(
        self, rows: DataFrame, version: Version, months: Sequence[str], row_count: int
    ) -> None:
        """Upsert rows that are cheap to recompute, given their ``months`` and approximate ``row_count``."""
        self._finish_interrupted()
        existing_months = self._stored_months()
        months = sorted(months)
        empty_df = create_empty_df(self.spark, self.schema)
        aligned = empty_df.unionByName(rows, allowMissingColumns=True).select(
            *empty_df.columns
        )
        updates = aligned.withColumn("month", _month_partition(col(self.time)))
        if overlapping_months := existing_months.intersection(months):
            # A single shuffle serves both deduplication by key and the output file layout.
            existing = self._scan(self.path).filter(col("month").isin(months))
            estimated_existing_rows = (
                estimate_scan_bytes(existing)
                * len(overlapping_months)
                // len(existing_months)
                // _STORED_ROW_BYTES
            )
            combined = existing.withColumn("is_new", lit(False)).union(
                updates.select("*", lit(True))
            )
            repartitioned = self._arranged(
                combined, estimated_existing_rows + row_count
            )
            merged = latest_per_key(
                repartitioned, ["month", *self.key], [*version, "is_new"]
            )
            self._save_and_replace(merged.drop("is_new"), months)
        elif months:
            self._replace_months(self._arranged(updates, row_count))

    def _save_and_replace(self, rows: DataFrame, months: list[str]) -> None:
        staging_path = f"{self.path}/{_PENDING_NAME}/{uuid.uuid4().hex}"
        rows.write.parquet(staging_path)
        write_metadata_file(
            self.spark,
            f"{staging_path}/{_MONTHS_METADATA_FILE}",
            " ".join([*months, _END_MARKER]),
        )
        self._replace_months(self._scan(staging_path))
        # Clear the metadata file first so partially deleted staging data is never mistaken for a pending merge.
        write_metadata_file(self.spark, f"{staging_path}/{_MONTHS_METADATA_FILE}")
        file_system, jvm_path = hadoop_path(self.spark, staging_path)
        file_system.delete(jvm_path, True)

    def _stored_months(self) -> set[str]:
        visible_names = [
            name
            for name in list_child_names(self.spark, self.path)
            if not name.startswith(("_", "."))
        ]
        if not all(name.startswith("month=") for name in visible_names):
            raise ValueError(
                f"{self.path} is not divided by month; upsert its rows into a new table"
            )
        return {name.removeprefix("month=") for name in visible_names}

    def _finish_interrupted(self) -> None:
        """Commit pending merges. Their files belong to another run, so mark them complete without deleting them."""
        for staging_path, _ in self._interrupted():
            self._replace_months(self._scan(staging_path))
            write_metadata_file(self.spark, f"{staging_path}/{_MONTHS_METADATA_FILE}")

    def _interrupted(self) -> list[tuple[str, list[str]]]:
        """Return the path and months of each staged merge that may not have been committed."""
        pending_merges = []
        for name in list_child_names(self.spark, f"{self.path}/{_PENDING_NAME}"):
            staging_path = f"{self.path}/{_PENDING_NAME}/{name}"
            tokens = (
                read_metadata_file(
                    self.spark, f"{staging_path}/{_MONTHS_METADATA_FILE}"
                )
                or ""
            ).split()
            if tokens[-1:] == [_END_MARKER]:
                pending_merges.append((staging_path, tokens[:-1]))
        return pending_merges

    def _arranged(self, rows: DataFrame, row_count: int) -> DataFrame:
        """Repartition by month. Large inputs are range-partitioned by month and key to split large months."""
        num_partitions = max(
            task_count(self.spark), math.ceil(row_count / _ROWS_PER_TASK)
        )
        if row_count <= _ROWS_PER_TASK:
            return rows.repartition(num_partitions, "month")
        return rows.repartitionByRange(num_partitions, "month", *self.key)

    def _replace_months(self, repartitioned: DataFrame) -> None:
        replacing_partitions(
            repartitioned.sortWithinPartitions("month", *self.key), "month"
        ).parquet(self.path)

    def _scan(self, folder: str) -> DataFrame:
        return read_if_present(self.spark, folder, f"{self.schema}, month STRING")


def metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the monthly station counts table, with lineage columns for each item's source file or put."""
    lineage_schema = (
        "written_at TIMESTAMP_NTZ, bucket STRING, object_key STRING, put_id BIGINT"
    )
    return KeyedTable(
        spark,
        path,
        f"{schemas.ITEMS_SCHEMA}, {lineage_schema}",
        schemas.ITEM_KEY,
        "date",
    )


def _month_partition(time: Column) -> Column:
    """Return the ``yyyy-MM`` partition value. Invalid months map to ``other`` to bound the partition count."""
    month = substring(time.cast("string"), 1, 7)
    return when(month.rlike(r"\d{4}-(0[1-9]|1[0-2])"), month).otherwise("other")
