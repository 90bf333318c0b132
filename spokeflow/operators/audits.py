"""Validation and reconciliation checks for files, notifications and the keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from spokeflow.functions.keys import (
    base_name,
    is_csv,
    metrics_key,
    period_from_raw_key,
    raw_key,
)
from spokeflow.functions.names import fill_null_name
from spokeflow.functions.times import month_period, parse_time, elapsed_seconds
from spokeflow.operators.items import read_metric_rows
from spokeflow.schemas import (
    COUNTS,
    ITEM_COLUMNS,
    ITEM_KEY,
    METRICS_COLUMNS,
    OBJECT_ID_COLUMNS,
    STATION_NAMES,
)
from spokeflow.scratch import materialize
from spokeflow.sources.csv_files import has_columns, inspect_csv, is_readable, read_rows

_MONTH_FILE_PATTERN = r"\A\d{4}-(0[1-9]|1[0-2])\.csv\z"


def validate_month_files(files: DataFrame) -> DataFrame:
    """Check that each pending file is readable, has the required columns and only has rows for its named month."""
    file_name = col("file_name")
    validation_error = (
        when(~is_csv(file_name), "not_csv")
        .when(~is_readable(), "unreadable")
        .when(~has_columns("departure", *STATION_NAMES), "missing_columns")
        .when(~file_name.rlike(_MONTH_FILE_PATTERN), "bad_name")
    )
    # Storing the error in ``problem`` also prevents the file's rows from being parsed.
    validated_df = inspect_csv(files).withColumn("problem", validation_error)
    file_cols = ["bucket", "file_name", "problem", "data_rows"]
    in_month = month_period(parse_time(col("departure"))) == period_from_raw_key(
        file_name
    )
    counts_df = (
        read_rows(validated_df, ["departure"], file_cols, keep_empty=True)
        .groupBy(*file_cols)
        .agg((col("data_rows") - count_if(in_month)).alias("stray_rows"))
    )
    content_status = (
        when(col("data_rows") == 0, "no_rows")
        .when(col("stray_rows") > 0, "stray_rows")
        .otherwise("ok")
    )
    return counts_df.select(
        "bucket",
        "file_name",
        coalesce("problem", content_status).alias("status"),
        *[
            when(is_readable(), col(count_col)).alias(count_col)
            for count_col in ("data_rows", "stray_rows")
        ],
    )


def check_metrics_balance(files: DataFrame) -> DataFrame:
    """Check the invariant that total departures equal total returns in each readable metrics file."""
    file_cols = [*OBJECT_ID_COLUMNS, "data_rows"]
    metrics_df = read_metric_rows(
        inspect_csv(files).filter(is_readable()), file_cols, keep_empty=True
    )
    is_rejected = col("reason").isNotNull()
    departures, returns = (
        coalesce(F.sum(when(~is_rejected, col(count_col))), lit(0))
        for count_col in COUNTS
    )
    return metrics_df.groupBy(*file_cols).agg(
        count_if(is_rejected & (col("data_rows") > 0)).alias("rejected_rows"),
        departures.alias("departures"),
        returns.alias("returns"),
        (departures == returns).alias("balanced"),
    )


def months_awaiting_metrics(
    raw_files: DataFrame, metrics_files: DataFrame
) -> DataFrame:
    """Classify the metrics for each raw monthly file as missing, unreadable, stale or current."""
    key = col("object_key")
    month_files = inspect_csv(
        raw_files.filter(is_csv(key) & (key == raw_key(base_name(key))))
    ).select(
        *OBJECT_ID_COLUMNS,
        metrics_key(base_name(key)).alias("metrics_key"),
        "modified_at",
        col("data_rows").alias("trips"),
    )
    published_df = inspect_csv(metrics_files).select(
        "bucket",
        key.alias("metrics_key"),
        col("modified_at").alias("published_at"),
        "problem",
    )
    status = (
        when(col("published_at").isNull(), "missing")
        .when(~is_readable(), "unreadable")
        .when(col("published_at") < col("modified_at"), "stale")
        .otherwise("current")
    )
    return month_files.join(published_df, ["bucket", "metrics_key"], "left").select(
        *OBJECT_ID_COLUMNS, "metrics_key", status.alias("status"), "trips"
    )


def audit_deliveries(notifications: DataFrame, files: DataFrame) -> DataFrame:
    """Report the notification count and write-to-notification lag for each file in storage or in a notification."""
    received_at = col("received_at")
    modified_at = col("modified_at")
    stored_df = files.select(*OBJECT_ID_COLUMNS, "modified_at")
    # AQE can split a skewed key (a file with many notifications) in a left join but not in a full
    # outer join, so files without notifications are added through a union.
    notified_df = notifications.select(*OBJECT_ID_COLUMNS, "received_at").join(
        stored_df, list(OBJECT_ID_COLUMNS), "left"
    )
    file_stats = (
        notified_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*OBJECT_ID_COLUMNS, "modified_at")
        .agg(
            count(received_at).alias("announcements"),
            F.max(received_at).alias("last_received"),
            F.min(when(received_at >= modified_at, received_at)).alias("noticed_at"),
        )
    )
    status = (
        when(modified_at.isNull(), "no_object")
        .when(col("announcements") == 0, "never_announced")
        .when(col("noticed_at").isNull(), "outdated")
        .otherwise("announced")
    )
    return file_stats.select(
        *OBJECT_ID_COLUMNS,
        "announcements",
        "last_received",
        status.alias("status"),
        elapsed_seconds(modified_at, col("noticed_at")).alias("lag_seconds"),
    )


def reconcile_items(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return keys that are missing from either the files or the keyed table, or whose counts differ."""

    def select_counts(items: DataFrame, source: str) -> DataFrame:
        counts = struct(
            col("departure_count").alias(f"{source}_departures"),
            col("return_count").alias(f"{source}_returns"),
        )
        return items.select(*ITEM_KEY, counts.alias(source))

    status = (
        when(col("stored").isNull(), "not_stored")
        .when(col("file").isNull(), "no_file")
        .when(col("file") != col("stored"), "differs")
    )
    return (
        select_counts(expected_df, "file")
        .join(select_counts(stored_df, "stored"), list(ITEM_KEY), "full")
        .select(*ITEM_KEY, status.alias("status"), "file.*", "stored.*")
        .filter(col("status").isNotNull())
    )


def reconcile_published_metrics(
    flow_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Compare recomputed flow with the totals of valid published rows, per metrics file and station.

    Published totals are null for a station missing from the file. A file is flagged ``republished``
    if any count differs.
    """
    published_cols = {
        "published_departures": "departure_count",
        "published_returns": "return_count",
    }
    valid_df = published_df.filter(col("reason").isNull())
    count_exprs = [
        zeroifnull(count_col).alias(name) for name, count_col in published_cols.items()
    ]
    published_counts = valid_df.select(*OBJECT_ID_COLUMNS, "station_name", *count_exprs)
    combined_df = flow_df.unionByName(published_counts, allowMissingColumns=True)
    station_totals = materialize(
        combined_df.groupBy(
            *OBJECT_ID_COLUMNS,
            fill_null_name(col("station_name")).alias("station_name"),
        ).agg(
            *[zeroifnull(F.sum(count_col)).alias(count_col) for count_col in COUNTS],
            *[F.sum(name).alias(name) for name in published_cols],
        )
    )
    mismatched_stations = station_totals.filter(
        array(*published_cols) != array(*COUNTS)
    )
    mismatched_files = mismatched_stations.select(
        *OBJECT_ID_COLUMNS, lit(True).alias("republished")
    )
    return station_totals.join(
        materialize(mismatched_files.distinct()), list(OBJECT_ID_COLUMNS), "left"
    ).fillna({"republished": False})


def classify_reload_outcomes(
    before_df: DataFrame, after_df: DataFrame, file_versions: DataFrame
) -> DataFrame:
    """Label each item ``no_file``, ``added``, ``repaired`` or ``confirmed`` after reloading ``file_versions``."""
    previous_df = before_df.select(*ITEM_KEY, struct(*METRICS_COLUMNS).alias("old"))
    reloaded_df = after_df.join(
        file_versions.withColumn("has_file", lit(True)), file_versions.columns, "left"
    )
    outcome = (
        when(col("has_file").isNull(), "no_file")
        .when(col("old").isNull(), "added")
        .when(col("old") == struct(*METRICS_COLUMNS), "confirmed")
        .otherwise("repaired")
    )
    return reloaded_df.join(previous_df, list(ITEM_KEY), "left").select(
        *ITEM_COLUMNS, outcome.alias("outcome")
    )
