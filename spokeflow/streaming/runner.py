"""Start streaming queries and configure their triggers, checkpoints and state store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokeflow.scratch import scratch_scope

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_conf_lock = Lock()


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``batch_handler``.

    The last batch may be replayed with the same ID after a restart, so the handler must be
    idempotent. Scratch data materialized by the handler is deleted when it returns.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _configure_writer(writer, checkpoint, interval).start()


def start_parquet_append(
    stream_df: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends the stream to a Parquet table with exactly-once semantics."""
    return _configure_writer(
        stream_df.writeStream.format("parquet"), checkpoint, interval
    ).start(table)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context. Existing session settings take precedence."""
    with _conf_lock:
        unset_keys = [
            key
            for key in _ROCKSDB_STATE_STORE_CONF
            if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _configure_writer(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger)
