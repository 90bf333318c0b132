"""Impute missing station names and temperatures by forward-filling from earlier trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    first,
    inline,
    last,
    lead,
    lit,
    struct,
    trim,
    when,
)

from spokeflow.functions.numbers import finite
from spokeflow.functions.times import hour_start
from spokeflow.scratch import materialize

_ENDPOINTS = ("departure", "return")
_IMPUTED_COLUMNS = ("departure_name", "return_name", "temperature")


def fill_gaps(trips: DataFrame) -> DataFrame:
    """Impute missing names and temperatures in cleaned trips, counting the imputed fields in ``filled``.

    A null or all-space name is filled from trips with the same station id at either endpoint. A null or non-finite
    temperature is filled from any trip. The latest value at or before the departure is used, falling back to the
    earliest one after it, with ties broken by the smallest value. Only trips with missing values are joined.
    """
    names = {
        f"{end}_name": when(trim(f"{end}_name") != "", col(f"{end}_name"))
        for end in _ENDPOINTS
    }
    trips = trips.withColumns(names | {"temperature": finite(col("temperature"))})
    endpoints = [
        struct(col(f"{end}_id").alias("station_id"), col(f"{end}_name").alias("value"))
        for end in _ENDPOINTS
    ]
    observed_names = trips.select("departure", inline(array(*endpoints))).filter(
        col("station_id").isNotNull()
    )
    name_fills = materialize(
        _find_fill_values(observed_names, ["station_id"], col("departure").cast("date"))
    )
    temperatures = trips.select("departure", col("temperature").alias("value"))
    temperature_fills = materialize(
        _find_fill_values(temperatures, [], hour_start(col("departure")))
    )

    incomplete = trips.withColumn("gaps", _null_count()).filter(col("gaps") > 0)
    for end in _ENDPOINTS:
        incomplete = _fill_nulls(
            incomplete,
            f"{end}_name",
            name_fills.withColumnRenamed("station_id", f"{end}_id"),
        )
    imputed = _fill_nulls(incomplete, "temperature", temperature_fills).withColumn(
        "filled", col("gaps") - _null_count()
    )
    return (
        trips.filter(_null_count() == 0)
        .withColumn("filled", lit(0))
        .unionByName(imputed.drop("gaps"))
    )


def _find_fill_values(
    observations: DataFrame, key: Sequence[str], time_bucket: Column
) -> DataFrame:
    """For each key and ``departure`` with a null ``value``, return the last known value, or else the key's first.

    Values are forward-filled within each ``time_bucket`` and then across buckets, so no window partition holds all
    rows of a hot key. The first step is materialized so its consumers don't each rescan and reshuffle the input.
    """
    forward_filled = materialize(
        _forward_fill_within_buckets(observations, key, time_bucket)
    )
    key_window = Window.partitionBy(*key).orderBy("slot")
    initial_value = coalesce(
        last("last", ignorenulls=True).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        first("first", ignorenulls=True).over(
            key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )
    buckets = forward_filled.filter("ends_slot").withColumn("opening", initial_value)
    initial_values = buckets.filter("opens_empty").select(*key, "slot", "opening")
    gaps = forward_filled.filter("has_gap").join(initial_values, [*key, "slot"], "left")
    return gaps.select(*key, "departure", coalesce("last", "opening").alias("value"))


def _forward_fill_within_buckets(
    observations: DataFrame, key: Sequence[str], time_bucket: Column
) -> DataFrame:
    """Return each key's running ``first`` and ``last`` value per bucket, at timestamps that have a gap or end a bucket.

    Observations are aggregated by key and timestamp first, so a heavily duplicated trip doesn't inflate the window.
    """
    per_timestamp = observations.groupBy(*key, "departure").agg(
        F.min("value").alias("value"), bool_or(col("value").isNull()).alias("has_gap")
    )
    bucket_window = Window.partitionBy(*key, "slot").orderBy("departure")
    forward_filled = per_timestamp.withColumn("slot", time_bucket).select(
        *key,
        "slot",
        "departure",
        "has_gap",
        first("value", ignorenulls=True).over(bucket_window).alias("first"),
        last("value", ignorenulls=True).over(bucket_window).alias("last"),
        first("value").over(bucket_window).isNull().alias("opens_empty"),
        lead("departure").over(bucket_window).isNull().alias("ends_slot"),
    )
    return forward_filled.filter(col("has_gap") | col("ends_slot"))


def _fill_nulls(trips: DataFrame, column: str, found: DataFrame) -> DataFrame:
    joined = trips.join(found, found.drop("value").columns, "left")
    return joined.withColumn(column, coalesce(column, "value")).drop("value")


def _null_count() -> Column:
    return sum(col(name).isNull().cast("int") for name in _IMPUTED_COLUMNS)
