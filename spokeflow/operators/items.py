"""Keyed table items: one per month label and station, built from metrics files or station flow."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    lit,
    try_divide,
    when,
)

from spokeflow.frames import with_columns_evaluated_once, latest_per_key
from spokeflow.functions.keys import period_from_metrics_key
from spokeflow.functions.names import UNKNOWN_STATION, metric_type, fill_null_name
from spokeflow.functions.numbers import whole_number
from spokeflow.operators.flow import filter_named_stations
from spokeflow.schemas import COUNTS, ITEM_KEY, METRICS_COLUMNS, OBJECT_ID_COLUMNS
from spokeflow.sources.csv_files import read_rows

# When several files contain the same item, the file that sorts last by these columns takes precedence.
FILE_VERSION_COLUMNS = ("written_at", *OBJECT_ID_COLUMNS)


def read_metric_rows(
    files: DataFrame, keep: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Read rows from inspected metrics files, with counts as both raw text and parsed numbers.

    ``reason`` identifies counts that are declared in the header but aren't valid integers in the
    row: ``departure_count``, ``return_count`` or ``both``. It is null for valid rows.
    """
    header_flags = {
        f"has_{name}": array_position("header", name) > 0 for name in COUNTS
    }
    raw_rows = read_rows(
        with_columns_evaluated_once(files, **header_flags),
        METRICS_COLUMNS,
        [*keep, *header_flags],
        keep_empty,
    )
    parsed_rows = with_columns_evaluated_once(
        raw_rows.withColumnsRenamed(
            {"departure_count": "departure_text", "return_count": "return_text"}
        ),
        departure_count=whole_number(col("departure_text")),
        return_count=whole_number(col("return_text")),
    )
    invalid_departures, invalid_returns = (
        col(f"has_{name}") & col(name).isNull() for name in COUNTS
    )
    reason = (
        when(invalid_departures & invalid_returns, "both")
        .when(invalid_departures, "departure_count")
        .when(invalid_returns, "return_count")
    )
    return parsed_rows.withColumn("reason", reason).drop(*header_flags)


def read_rows_with_period(files: DataFrame) -> DataFrame:
    """Read all rows from inspected metrics files, with the source file and the ``period`` from its name."""
    period = period_from_metrics_key(col("object_key")).alias("period")
    return read_metric_rows(files, OBJECT_ID_COLUMNS).select(
        *OBJECT_ID_COLUMNS, period, *METRICS_COLUMNS
    )


def read_versioned_rows(files: DataFrame) -> DataFrame:
    """Read rows from inspected metrics files, with the source file's name and modification time."""
    return read_metric_rows(
        files.withColumnRenamed("modified_at", "written_at"), FILE_VERSION_COLUMNS
    )


def get_rejected_rows(versioned_rows: DataFrame) -> DataFrame:
    """Return the versioned rows that failed validation, with their raw values."""
    rejected = versioned_rows.filter(col("reason").isNotNull())
    return rejected.select(
        *OBJECT_ID_COLUMNS, "station_name", "departure_text", "return_text", "reason"
    )


def get_latest_items(versioned_rows: DataFrame) -> DataFrame:
    """Convert valid versioned rows to items, taking each item from the latest file that contains it."""
    accepted = versioned_rows.filter(col("reason").isNull())
    items = to_items(
        accepted, period_from_metrics_key(col("object_key")), FILE_VERSION_COLUMNS
    )
    return latest_per_key(items, ITEM_KEY, FILE_VERSION_COLUMNS)


def to_items(
    counts: DataFrame,
    date: Column,
    source_cols: Sequence[str] = (),
    null_label: str = UNKNOWN_STATION,
) -> DataFrame:
    """Convert station counts to items keyed by month label and station, treating null counts as 0.

    Rows with the same key and ``source_cols`` values are summed, so a file's two rows for unnamed
    stations don't overwrite each other.
    """
    station_name = fill_null_name(col("station_name"), null_label).alias("station_name")
    sums = [coalesce(F.sum(count_col), lit(0)).alias(count_col) for count_col in COUNTS]
    return with_metric_type(
        counts.groupBy(date.alias("date"), station_name, *source_cols).agg(*sums)
    )


def with_metric_type(counts: DataFrame) -> DataFrame:
    """Add the ``metric_type`` key column, derived from the station name."""
    return counts.withColumn("metric_type", metric_type(col("station_name")))


def to_export_rows(items: DataFrame, include_period: bool = False) -> DataFrame:
    """Format the items of named stations for BI export, without aggregation. Missing counts become 0."""
    period_cols = [col("date").alias("period")] if include_period else []
    return (
        filter_named_stations(items)
        .select(*period_cols, *METRICS_COLUMNS)
        .fillna(0, list(COUNTS))
    )


def station_totals(items: DataFrame) -> DataFrame:
    """Sum the exported counts per station, adding net flow and share of total traffic."""
    exported = to_export_rows(items, include_period=True)
    total_traffic = exported.agg(
        F.sum((col("departure_count") + col("return_count")).cast("double"))
    ).scalar()
    departures = col("departures")
    returns = col("returns")
    return (
        exported.groupBy("station_name")
        .agg(
            count_distinct("period").alias("months"),
            F.sum("departure_count").alias("departures"),
            F.sum("return_count").alias("returns"),
        )
        .withColumn("net_flow", returns - departures)
        .withColumn("traffic_share", try_divide(departures + returns, total_traffic))
    )
