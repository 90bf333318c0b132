"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A table written there cuts lineage and outlives any executor. Every folder gets a fresh name and
is removed again by the run that made it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from spokeflow.paths import hadoop_path
from spokeflow.session import is_local

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokeflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing scope or the application ends."""
    folder = f"{get_checkpoint_folder(spark)}/spokeflow-{label}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    scope = _scoped_folders.get()
    if scope is None:
        file_system.deleteOnExit(path)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that long-running jobs don't exhaust storage."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **parquet_options: str
) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and return a scan of it, by default in the same session."""
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.options(**parquet_options).mode("append").parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        _delete_folder(table.sparkSession, _table_folders.pop(table))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute aggregate metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count=count("*"))
    return materialized_df, metrics["row_count"]


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed by the next action on the DataFrame."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, path = hadoop_path(spark, scratch_folder)
    file_system.delete(path, True)
