"""Build SCD Type 2 version history from a change log, with skew handling for hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from spokeflow.scratch import materialize, materialize_with_count
from spokeflow.session import task_count

HOT_KEY_THRESHOLD = 50_000


@dataclass(frozen=True)
class ChangeLog:
    """Column layout of a change log. Writes to each key are ordered by ``time``, then ``tiebreak``."""

    key: Sequence[str]
    values: Sequence[str]
    time: str
    tiebreak: str

    def history(
        self, writes: DataFrame, hot_key_threshold: int = HOT_KEY_THRESHOLD
    ) -> DataFrame:
        """Return a numbered version for each write that changed its key's values, valid until the next.

        Most keys use a single window. Keys with more than ``hot_key_threshold`` writes are split across tasks.
        """
        writes, key_columns = materialize(writes), list(self.key)
        hot_keys, hot_key_count = materialize_with_count(
            writes.groupBy(*key_columns)
            .count()
            .filter(col("count") > hot_key_threshold)
        )
        if not hot_key_count:
            return self._history_by_key(writes)
        regular_writes, hot_writes = (
            writes.join(hot_keys, key_columns, how)
            for how in ("left_anti", "left_semi")
        )
        return self._history_by_key(regular_writes).union(
            self._history_by_chunk(hot_writes.distinct())
        )

    def _history_by_key(self, writes: DataFrame) -> DataFrame:
        return self._as_versions(
            self._changes(writes, self.key), col("place"), col("next_time")
        )

    def _history_by_chunk(self, writes: DataFrame) -> DataFrame:
        """Range-partition the log, detect changes within each chunk, then reconcile chunk boundaries."""
        partitioned = writes.repartitionByRange(
            task_count(writes.sparkSession), *self.key, self.time, self.tiebreak
        )
        # Range bounds are sampled, so materialize the chunk IDs to keep them stable across uses.
        chunked = materialize(partitioned.withColumn("chunk", spark_partition_id()))
        key_and_chunk = [*self.key, "chunk"]
        candidates = self._changes(chunked, key_and_chunk)
        with_boundaries = candidates.join(
            self._across_chunks(candidates), key_and_chunk
        )
        return self._as_versions(
            with_boundaries.filter(col("place") > col("repeats")),
            version_no=col("before") + col("place") - col("repeats"),
            valid_to=coalesce("next_time", "next_change"),
        )

    def _changes(self, writes: DataFrame, group: Sequence[str]) -> DataFrame:
        """Keep each group's first write and any that differ from the previous one, which excludes retries."""
        window = Window.partitionBy(*group).orderBy(self.time, self.tiebreak)
        return (
            writes.withColumn("values", struct(*self.values))
            .withColumn("previous", lag("values").over(window))
            .filter(~col("values").eqNullSafe(col("previous")))
            .withColumns(
                {
                    "place": row_number().over(window),
                    "next_time": lead(self.time).over(window),
                }
            )
        )

    def _across_chunks(self, candidates: DataFrame) -> DataFrame:
        """Compute the boundary metadata needed to merge each key's chunks.

        ``repeats`` is 1 if a chunk's first write matches the previous chunk's last values, ``before``
        counts the versions in earlier chunks, and ``next_change`` is the first change time in later ones.
        """
        summaries = candidates.groupBy(*self.key, "chunk").agg(
            count("*").alias("candidates"),
            min_by("values", "place").alias("first_values"),
            max_by("values", "place").alias("last_values"),
            F.min(self.time).alias("first_time"),
            F.min("next_time").alias("second_time"),
        )
        asc_window, desc_window = (
            Window.partitionBy(*self.key).orderBy(sort_order("chunk"))
            for sort_order in (asc, desc)
        )
        earlier_chunks, later_chunks = (
            window.rowsBetween(Window.unboundedPreceding, -1)
            for window in (asc_window, desc_window)
        )
        repeats = (
            col("first_values")
            .eqNullSafe(lag("last_values").over(asc_window))
            .cast("int")
        )
        version_count = col("candidates") - col("repeats")
        first_change = when(col("repeats") == 0, col("first_time")).otherwise(
            col("second_time")
        )
        return summaries.withColumn("repeats", repeats).select(
            *self.key,
            "chunk",
            "repeats",
            coalesce(F.sum(version_count).over(earlier_chunks), lit(0)).alias("before"),
            F.min(first_change).over(later_chunks).alias("next_change"),
        )

    def _as_versions(
        self, changes: DataFrame, version_no: Column, valid_to: Column
    ) -> DataFrame:
        return changes.select(
            *self.key,
            version_no.cast("int").alias("version_no"),
            self.tiebreak,
            *self.values,
            col(self.time).alias("valid_from"),
            valid_to.alias("valid_to"),
        )
