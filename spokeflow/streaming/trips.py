"""Aggregate tables updated incrementally from a stream of trips.

Running aggregates are kept in the query's on-disk state store. Each micro-batch upserts the aggregates
that changed, so replaying a batch after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.operators.daily import daily_means
from spokeflow.operators.flow import fill_null_station_names, station_flow
from spokeflow.operators.items import with_metric_type
from spokeflow.operators.stations import hourly_flow
from spokeflow.operators.trips import (
    STATION_EVENT_COLUMNS,
    clean_trips,
    deduplicate_trip_stream,
)
from spokeflow.sources.keyed_table import KeyedTable, metrics_table
from spokeflow.sources.tables import stream_table
from spokeflow.streaming.runner import start_foreach_batch, state_on_disk


def daily_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table for the daily time series."""
    return KeyedTable(
        spark, path, f"{schemas.DAILY_SERIES_SCHEMA}, trips BIGINT", ("date",), "date"
    )


def hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table of departure and return counts per station and hour."""
    schema = "station_name STRING, hour_start TIMESTAMP_NTZ, departures BIGINT, returns BIGINT"
    return KeyedTable(spark, path, schema, ("hour_start", "station_name"), "hour_start")


def start_station_flow(
    spark: SparkSession,
    trips: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the monthly station counts in the keyed table."""
    flow = station_flow(
        fill_null_station_names(clean_trips(_stream_raw_trips(spark, trips)))
    )
    items = with_metric_type(flow.withColumnRenamed("period", "date"))
    return _start_upsert_stream(
        items, metrics_table(spark, table), checkpoint, interval
    )


def start_daily_averages(
    spark: SparkSession,
    trips: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily averages. A late-arriving trip updates the row for its event date."""
    means = daily_means(clean_trips(_stream_raw_trips(spark, trips)))
    return _start_upsert_stream(means, daily_table(spark, table), checkpoint, interval)


def start_hourly_flow(
    spark: SparkSession,
    trips: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the hourly station counts from deduplicated trips.

    The state store retains a hash of every distinct trip, because a duplicate can arrive arbitrarily late.
    """
    counts = hourly_flow(
        deduplicate_trip_stream(_stream_raw_trips(spark, trips), STATION_EVENT_COLUMNS)
    )
    return _start_upsert_stream(
        counts, hourly_table(spark, table), checkpoint, interval
    )


def _stream_raw_trips(spark: SparkSession, trips: str) -> DataFrame:
    return stream_table(spark, trips, schemas.TRIPS_SCHEMA)


def _start_upsert_stream(
    aggregates: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        table.upsert(updates)

    with state_on_disk(table.spark):
        return start_foreach_batch(
            aggregates, upsert_batch, checkpoint, interval, output_mode="update"
        )
