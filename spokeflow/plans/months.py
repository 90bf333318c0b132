"""Queries that clean the reported trips, partition them by month and compute monthly statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, to_date, when

from spokeflow.jobs import compact
from spokeflow.operators import gaps, monthly, trip_files, trips
from spokeflow.plans import inputs
from spokeflow.schemas import TRIP_COLUMNS
from spokeflow.scratch import materialize, create_scratch_folder
from spokeflow.sources import month_tables
from spokeflow.sources.csv_files import read_rows
from spokeflow.sources.tables import append_batch, read_table

DAY_FIRST_FORMAT = "dd.MM.yyyy HH:mm"


def drop_null_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with a valid departure time, parsed and labelled with their month."""
    return inputs.load_trips(spark, data_dir).select("period", *TRIP_COLUMNS)


def parse_departure_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse departures as ISO or day-first timestamps, quarantining the full row if both formats fail."""
    classified_df = trips.classify_departures(
        read_table(spark, data_dir, "raw_trips"), [DAY_FIRST_FORMAT]
    )
    append_batch(
        trips.get_unparsed_rows(classified_df),
        create_scratch_folder(spark, "quarantine"),
    )
    return classified_df.select(
        "departure_text", "departure_name", "status", "departure", "period"
    )


def filter_month(
    spark: SparkSession, data_dir: str, period: str = "2024-06"
) -> DataFrame:
    """Write the clean trips partitioned by month, then read only the requested partition."""
    table_dir = create_scratch_folder(spark, "months")
    clean_df = inputs.load_trips(spark, data_dir)
    month_tables.write_months(clean_df, table_dir)
    return month_tables.read_month(spark, table_dir, period, clean_df.schema).select(
        *TRIP_COLUMNS
    )


def replace_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips by month, overwrite partitions from the drop folder, and report each month's status."""
    table_dir = create_scratch_folder(spark, "months")
    existing_df = inputs.load_trips(spark, data_dir)
    files = trip_files.lowercase_headers(inputs.load_exports(spark, data_dir))
    raw_df = read_rows(files, TRIP_COLUMNS, ["modified_at"]).withColumnRenamed(
        "modified_at", "received_at"
    )
    incoming_df = trips.cast_numeric_columns(trips.clean_trips(raw_df))
    old_months = month_tables.write_months(existing_df, table_dir)
    new_months = month_tables.write_months(
        incoming_df.select(*existing_df.columns), table_dir
    )

    period = col("period")
    status = when(~period.isin(new_months), "kept").when(
        period.isin(old_months), "replaced"
    )
    return monthly.month_coverage(
        month_tables.read_months(spark, table_dir, existing_df.schema)
    ).select(
        period,
        status.otherwise("added").alias("status"),
        "trips",
        "first_departure",
        "last_departure",
    )


def fill_trip_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing names and temperatures, write the trips by month, and read those fields back."""
    table_dir = create_scratch_folder(spark, "repaired")
    imputed_df = gaps.fill_gaps(inputs.load_trips(spark, data_dir))
    month_tables.write_months(imputed_df, table_dir)
    return month_tables.read_months(spark, table_dir, imputed_df.schema).select(
        "departure",
        "departure_id",
        "departure_name",
        "return_id",
        "return_name",
        "temperature",
        "filled",
    )


def compact_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips in nightly batches, compact the table, and report monthly file counts before and after."""
    table_dir = create_scratch_folder(spark, "months")
    clean_df = inputs.load_trips(spark, data_dir)
    compact.append_trips(clean_df, table_dir)
    before_df = materialize(
        compact.get_partition_sizes(spark, table_dir).toDF(
            "period", "files_before", "bytes_before"
        )
    )
    compact.compact_months(spark, table_dir)
    after_df = compact.get_partition_sizes(spark, table_dir).select(
        "period", col("files").alias("files_after")
    )
    counts_df = (
        month_tables.read_months(spark, table_dir, clean_df.schema)
        .groupBy("period")
        .agg(
            count("*").alias("trips"),
            count_distinct(to_date("received_at")).alias("deliveries"),
        )
    )
    return counts_df.join(before_df, "period").join(after_df, "period")


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and coverage of each month that has trips."""
    return monthly.month_coverage(inputs.load_trips(spark, data_dir))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long after each month's end all of its trips had been received."""
    return monthly.month_completeness(inputs.load_trips(spark, data_dir))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a run with counts of loaded and dropped rows, months, stations and exported rows."""
    raw_df, items_df = (
        read_table(spark, data_dir, name) for name in ("raw_trips", "stored_metrics")
    )
    return monthly.run_counts(raw_df, items_df)


def trip_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each month's trips for duplicates, late arrivals, missing names and implausible values."""
    return trips.profile_data_quality(read_table(spark, data_dir, "raw_trips"))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly median and tail quantiles of distance, duration and speed."""
    return monthly.measure_quantiles(inputs.load_trips(spark, data_dir))


def speed_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress riding speed on temperature for each month."""
    return monthly.speed_temperature_fit(inputs.load_trips(spark, data_dir))
