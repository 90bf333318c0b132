"""Queries for the metrics loader and its notifications."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.jobs import load
from spokeflow.operators import audits, notifications
from spokeflow.plans import inputs
from spokeflow.schemas import ITEM_COLUMNS
from spokeflow.scratch import create_scratch_folder
from spokeflow.sources.json_lines import write_json_lines
from spokeflow.sources.tables import read_if_present, read_table, table_path
from spokeflow.streaming import loader


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bucket and key from the first entry of each queue message, as a basic handler would."""
    return notifications.parse_first_entries(
        read_table(spark, data_dir, "handler_events")
    )


def build_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an object-created message for each stored metrics file and write the messages as JSON Lines."""
    messages = notifications.build_object_created_messages(
        inputs.open_object_store(spark, data_dir).metrics_csv()
    )
    write_json_lines(
        messages, "message", f"{create_scratch_folder(spark, 'replay')}/messages"
    )
    return messages


def metrics_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit metrics files for missing notifications, duplicate deliveries and delivery latency."""
    notifications_df = notifications.get_metrics_notifications(
        read_table(spark, data_dir, "handler_events")
    )
    return audits.audit_deliveries(
        notifications_df, inputs.open_object_store(spark, data_dir).metrics_zone()
    )


def route_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the delivery stream into a table of metrics files to load."""
    folder = create_scratch_folder(spark, "router")
    queue = table_path(data_dir, "handler_events")
    loader.start_router(
        spark, queue, f"{folder}/routed", f"{folder}/checkpoint"
    ).awaitTermination()
    return read_if_present(spark, f"{folder}/routed", loader.ROUTED_SCHEMA)


def isolate_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the delivery stream and return its dead-letter table."""
    folder = create_scratch_folder(spark, "triage")
    loader.start_triage(
        spark,
        table_path(data_dir, "handler_events"),
        table_path(data_dir, "bucket_objects"),
        dead_letters=f"{folder}/dead_letters",
        checkpoint=f"{folder}/checkpoint",
    ).awaitTermination()
    return read_if_present(spark, f"{folder}/dead_letters", loader.DEAD_LETTERS_SCHEMA)


def stream_upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert metrics for all queued deliveries and return the keyed table."""
    return _load_queue(spark, data_dir, table_path(data_dir, "handler_events"))


def replay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the notification for each bucket's first metrics file, load it, and return the keyed table."""
    queue = create_scratch_folder(spark, "queue")
    load.replay_metrics(spark, table_path(data_dir, "bucket_objects"), queue)
    return _load_queue(spark, data_dir, queue)


def _load_queue(spark: SparkSession, data_dir: str, queue: str) -> DataFrame:
    folder = create_scratch_folder(spark, "loader")
    table = inputs.copy_keyed_table(spark, data_dir, f"{folder}/table")
    loader.start_loader(
        spark,
        queue,
        table_path(data_dir, "bucket_objects"),
        table.path,
        dead_letters=f"{folder}/dead_letters",
        checkpoint=f"{folder}/checkpoint",
    ).awaitTermination()
    return table.read().select(*ITEM_COLUMNS)
