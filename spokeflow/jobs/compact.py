"""Append nightly deliveries to the month-partitioned trip table and compact the resulting small files."""

import json
import logging
import math
import uuid
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_date,
)

from spokeflow.frames import create_empty_df
from spokeflow.paths import (
    list_child_names,
    hadoop_path,
    escape_glob,
    read_metadata_file,
    write_metadata_file,
)
from spokeflow.sources.tables import replacing_partitions

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 1024 * 1024
_ROWS_PER_APPENDED_FILE = 2_000_000
# Rows are shuffled in contiguous runs of this size to preserve the ordering that compression relies on.
_RUN_ROWS = 256
_BACKUP_DIR = "_compacting"
_ROW_COUNTS_MARKER = "_rows"


def append_trips(trips: DataFrame, table: str) -> None:
    """Append clean trips to a table partitioned by month, with separate files for each ``received_at`` date."""
    received_date = coalesce(to_date("received_at").cast("string"), lit(""))
    tasks = {
        day: math.ceil(row_count / _ROWS_PER_APPENDED_FILE)
        for day, row_count in trips.groupBy(received_date).count().collect()
    }
    if tasks:
        repartitioned = _repartition_by_group(
            trips, received_date, tasks, spark_partition_id()
        )
        repartitioned.write.partitionBy("period").mode("append").parquet(table)


def get_partition_sizes(spark: SparkSession, table: str) -> DataFrame:
    """Return the number of data ``files`` and their total ``bytes`` per ``period``, using only the file listing."""
    if not _list_periods(spark, table):
        return create_empty_df(spark, "period STRING, files BIGINT, bytes BIGINT")
    listing = spark.read.format("binaryFile").load(escape_glob(table))
    if listing.columns[-1] != "period":
        raise ValueError(
            f"{table} is also divided by {listing.columns[-1]}, which merging a month's files would undo"
        )
    return listing.groupBy("period").agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_months(
    spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES
) -> list[str]:
    """Compact each month partition that has more files than its size requires; return those months.

    The target file count is the partition size divided by ``target_bytes``, rounded up. Compacted partitions are
    staged inside the table and their row counts validated before they replace the old files. After an interruption,
    rerun this before anything else writes to the table: it restores any partition that was left incomplete.
    """
    _restore_interrupted(spark, table)
    sizes = get_partition_sizes(spark, table).withColumn(
        "needed", ceil(col("bytes") / target_bytes)
    )
    tasks = dict(
        sizes.filter(col("files") > col("needed")).select("period", "needed").collect()
    )
    if not tasks:
        return []

    original = _read_partitions(spark, table, list(tasks))
    backup_path = f"{table}/{_BACKUP_DIR}/{uuid.uuid4().hex}"
    _repartition_for_compaction(original, tasks).write.partitionBy("period").parquet(
        backup_path
    )
    compacted = _read_partitions(spark, backup_path, _list_periods(spark, backup_path))
    expected_counts = _count_rows_by_period(original)
    if _count_rows_by_period(compacted) != expected_counts:
        raise RuntimeError(
            f"the compacted copy of {table} has other row counts; the table is unchanged"
        )
    write_metadata_file(
        spark, f"{backup_path}/{_ROW_COUNTS_MARKER}", json.dumps(expected_counts)
    )
    replacing_partitions(
        _repartition_for_compaction(compacted, tasks), "period"
    ).parquet(table)
    write_metadata_file(spark, f"{backup_path}/{_ROW_COUNTS_MARKER}")
    file_system, backup_hadoop_path = hadoop_path(spark, backup_path)
    file_system.delete(backup_hadoop_path, True)
    log.info("compacted %d months of %s", len(tasks), table)
    return sorted(tasks)


def _restore_interrupted(spark: SparkSession, table: str) -> None:
    """Restore partitions with fewer rows than their backup. Another run owns the backup, so only mark it as done."""
    for run_id in list_child_names(spark, f"{table}/{_BACKUP_DIR}"):
        backup_path = f"{table}/{_BACKUP_DIR}/{run_id}"
        counts_json = (
            read_metadata_file(spark, f"{backup_path}/{_ROW_COUNTS_MARKER}") or ""
        )
        if not counts_json.endswith("}"):
            continue
        expected_counts = json.loads(counts_json)
        existing_periods = [
            period
            for period, *_ in get_partition_sizes(spark, table).collect()
            if period in expected_counts
        ]
        actual_counts = (
            _count_rows_by_period(_read_partitions(spark, table, existing_periods))
            if existing_periods
            else {}
        )
        if incomplete_periods := [
            period
            for period, row_count in expected_counts.items()
            if actual_counts.get(period, 0) < row_count
        ]:
            replacing_partitions(
                _read_partitions(spark, backup_path, incomplete_periods), "period"
            ).parquet(table)
        write_metadata_file(spark, f"{backup_path}/{_ROW_COUNTS_MARKER}")


def _list_periods(spark: SparkSession, table: str) -> list[str]:
    return [
        name.removeprefix("period=")
        for name in list_child_names(spark, table)
        if name.startswith("period=")
    ]


def _read_partitions(
    spark: SparkSession, table: str, periods: Sequence[str]
) -> DataFrame:
    """Read the given month partitions, merging the schemas of their files."""
    reader = spark.read.options(basePath=table, mergeSchema=True)
    return reader.parquet(
        *[escape_glob(f"{table}/period={period}") for period in periods]
    )


def _count_rows_by_period(months: DataFrame) -> dict[str, int]:
    return dict(months.groupBy("period").count().collect())


def _repartition_for_compaction(
    months: DataFrame, tasks: Mapping[str, int]
) -> DataFrame:
    salt = F.hash("_metadata.file_name") + expr(f"_metadata.row_index div {_RUN_ROWS}")
    return _repartition_by_group(months, col("period"), tasks, salt)


def _repartition_by_group(
    rows: DataFrame, group: Column, tasks: Mapping[str, int], salt: Column
) -> DataFrame:
    """Give each group the number of dedicated partitions set in ``tasks``, so that it writes that many files."""
    ranges = {
        name: [end - count, count]
        for (name, count), end in zip(tasks.items(), accumulate(tasks.values()))
    }
    group_range = from_json(lit(json.dumps(ranges)), "MAP<STRING, ARRAY<INT>>")[group]
    assigned = rows.select(
        struct("*").alias("row"),
        (group_range[0] + pmod(salt, group_range[1])).cast("int").alias("task"),
    )
    return assigned.repartitionById(sum(tasks.values()), "task").select("row.*")
