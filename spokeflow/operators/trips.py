"""Clean raw trips and convert them to departure and return events."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from spokeflow.frames import with_columns_evaluated_once, require_columns
from spokeflow.functions.names import is_non_empty_name
from spokeflow.functions.numbers import is_positive, whole_number
from spokeflow.functions.times import month_period, parse_time, parse_time_with_format
from spokeflow.schemas import MEASURES, STATION_NAMES, TRIP_COLUMNS

LATE_ARRIVAL_THRESHOLD = "INTERVAL 48 HOURS"
# Columns that to_station_events reads from a cleaned trip.
STATION_EVENT_COLUMNS = ("departure", "return_time", *STATION_NAMES)


def with_departure_time(raw: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse the ``departure`` string to a timestamp, or null if it is invalid.

    ISO timestamps are always accepted. ``formats`` lists additional Spark datetime patterns.
    """
    text = col("departure")
    timestamp = coalesce(
        parse_time(text),
        *[parse_time_with_format(text, pattern) for pattern in formats]
    )
    return with_columns_evaluated_once(raw, departure=timestamp)


def clean_trips(raw: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse departures, add their ``period`` and drop trips without a valid one. Duplicates are kept."""
    require_columns(raw, ["departure"])
    departure = col("departure")
    if formats:
        trips = with_departure_time(raw, formats).withColumn(
            "period", month_period(departure)
        )
    else:
        # ISO strings start with the year and month, so period filters can be pushed down before parsing.
        trips = with_departure_time(raw.withColumn("period", departure.substr(1, 7)))
    return trips.filter(departure.isNotNull())


def classify_departures(raw: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse departures and record the outcome in ``status``, keeping every row.

    The status is ``iso``, ``declared``, ``missing`` or ``invalid``. The original string is preserved
    in ``departure_text``.
    """
    text = col("departure_text")
    with_iso = with_columns_evaluated_once(
        raw.withColumnRenamed("departure", "departure_text"), iso=parse_time(text)
    )
    timestamp = coalesce(
        "iso", *[parse_time_with_format(text, pattern) for pattern in formats]
    )
    status = (
        when(col("iso").isNotNull(), "iso")
        .when(col("departure").isNotNull(), "declared")
        .when(text.isNull() | (text == ""), "missing")
        .otherwise("invalid")
    )
    return (
        with_columns_evaluated_once(with_iso, departure=timestamp)
        .withColumns({"status": status, "period": month_period(col("departure"))})
        .drop("iso")
    )


def get_unparsed_rows(classified: DataFrame) -> DataFrame:
    """Return the classified rows whose departure failed to parse, with their raw values and status."""
    failed = classified.filter(col("departure").isNull()).drop("departure", "period")
    return failed.withColumnRenamed("departure_text", "departure")


def cast_numeric_columns(raw: DataFrame) -> DataFrame:
    """Cast the IDs and measures of trips read from CSV to numeric types. Invalid values become null."""
    ids = {name: whole_number(col(name)) for name in ("departure_id", "return_id")}
    return raw.withColumns(
        ids | {name: col(name).try_cast("double") for name in MEASURES}
    )


def with_return_time(trips: DataFrame) -> DataFrame:
    """Add ``returned_at``, the parsed return time; null if it is invalid."""
    return with_columns_evaluated_once(
        trips, returned_at=parse_time(col("return_time"))
    )


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Return one row per distinct trip, with its occurrence count in ``copies``."""
    return raw.groupBy(*TRIP_COLUMNS).agg(count("*").alias("copies"))


def deduplicate_trip_stream(raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Clean and deduplicate a trip stream, however late duplicates arrive, optionally selecting only ``columns``.

    The state store holds only digests of rows with a valid departure. Rows are deduplicated locally
    before the shuffle; otherwise all copies of a heavily duplicated trip would go to one task.
    """
    # Normalize signed zeros so that -0.0 and 0.0 produce the same digest.
    measures = [
        when(col(name) == 0, 0.0).otherwise(col(name)).alias(name) for name in MEASURES
    ]
    trip = struct(*[name for name in TRIP_COLUMNS if name not in MEASURES], *measures)
    trips = clean_trips(raw.withColumn("digest", unhex(sha2(to_json(trip), 256))))
    batch_deduplicated = _deduplicate_within_batches(
        trips.select("digest", *columns) if columns else trips
    )
    return batch_deduplicated.dropDuplicates(["digest"]).drop("digest")


def to_station_events(trips: DataFrame) -> DataFrame:
    """Explode trips into departure and return events at named stations: ``station_name``, ``moved_at``, ``departs``."""

    def build_event(name_column: str, time_column: str, is_departure: bool) -> Column:
        return struct(
            col(name_column).alias("station_name"),
            col(time_column).alias("moved_at"),
            lit(is_departure).alias("departs"),
        )

    event_pair = array(
        build_event("departure_name", "departure", True),
        build_event("return_name", "returned_at", False),
    )
    events = with_return_time(trips).select(inline(event_pair))
    return events.filter(
        is_non_empty_name(col("station_name")) & col("moved_at").isNotNull()
    )


def filter_named_departures(trips: DataFrame) -> DataFrame:
    """Keep trips with a non-empty ``departure_name`` and rename that column to ``station_name``."""
    named_departures = trips.filter(is_non_empty_name(col("departure_name")))
    return named_departures.withColumnRenamed("departure_name", "station_name")


def filter_named_routes(trips: DataFrame) -> DataFrame:
    """Keep trips that have both a departure and a return station name."""
    return trips.filter(_has_both_names())


def profile_data_quality(raw: DataFrame) -> DataFrame:
    """Count duplicates, late arrivals, and rows with missing station names or invalid values per month.

    Rows without a valid departure are counted under a null period.
    """
    departed_at = col("departed_at")
    returned_at = col("returned_at")
    is_late = col("received_at") > departed_at + expr(LATE_ARRIVAL_THRESHOLD)
    distinct_trips = (
        with_columns_evaluated_once(raw, departed_at=parse_time(col("departure")))
        .groupBy(*TRIP_COLUMNS, "departed_at")
        .agg(count("*").alias("copies"), count_if(is_late).alias("late_copies"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    has_valid_measures = is_positive(col("distance")) & is_positive(col("duration"))
    return (
        with_return_time(distinct_trips)
        .groupBy(month_period(departed_at).alias("period"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            F.sum("late_copies").alias("late_rows"),
            count_rows_where(~_has_both_names()).alias("unnamed_rows"),
            count_rows_where(returned_at.isNull() | (returned_at < departed_at)).alias(
                "bad_return_rows"
            ),
            count_rows_where(~has_valid_measures).alias("bad_measure_rows"),
        )
    )


def _deduplicate_within_batches(trips: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by ``digest``. Spark's built-in streaming deduplication needs a shuffle and state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["digest"]
            yield batch.take(pc.index_in(pc.unique(digests), digests))

    return trips.mapInArrow(deduplicate_batches, trips.schema)


def _has_both_names() -> Column:
    return is_non_empty_name(col("departure_name")) & is_non_empty_name(
        col("return_name")
    )
