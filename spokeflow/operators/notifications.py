"""Parse and build object-created notifications.

A delivery's payload is a list of records. Each record either contains a message in its ``body``,
optionally wrapped in a topic envelope, or is itself an entry. A message is a list of entries, each
referencing one object. All transformations are stateless and support streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    nullif,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from spokeflow.frames import with_columns_evaluated_once
from spokeflow.functions.json_text import (
    extract_array,
    parse_object,
    extract_string,
    extract_as_text,
)
from spokeflow.functions.keys import (
    decode_key,
    encode_key,
    is_metrics_key,
    period_from_metrics_key,
)
from spokeflow.schemas import OBJECT_ID_COLUMNS
from spokeflow.sources.csv_files import is_readable

# Constants from the S3 event notification format.
EVENT_SOURCE = "aws:s3"
DEFAULT_REGION = "us-east-1"
OBJECT_CREATED = "ObjectCreated:Put"
TEST_EVENT = "s3:TestEvent"

ENTRY_KEY = ("delivery_id", "record_no", "entry_no")

# These schemas cover only the fields read from a payload, envelope or message.
_ENTRY_SCHEMA = "STRUCT<bucket: STRUCT<name: VARIANT>, object: STRUCT<key: VARIANT>>"
_MESSAGE_SCHEMA = f"Records ARRAY<STRUCT<body: VARIANT, s3: {_ENTRY_SCHEMA}>>, Message VARIANT, Event VARIANT"


def parse_first_entries(deliveries: DataFrame) -> DataFrame:
    """Extract the bucket and undecoded key of each body's first entry, without unwrapping envelopes.

    This is all that a naive queue handler sees, so comparing it with :func:`parse_entries` shows what
    such a handler misses.
    """
    records = _parse_records(deliveries).filter(col("body").isNotNull())
    message = col("message")
    return with_columns_evaluated_once(
        records, message=parse_object(col("body"), _MESSAGE_SCHEMA)
    ).select(
        "delivery_id",
        "record_no",
        extract_as_text(message, "$.Records[0].s3.bucket.name").alias("bucket"),
        extract_as_text(message, "$.Records[0].s3.object.key").alias("raw_key"),
    )


def parse_entries(deliveries: DataFrame) -> DataFrame:
    """Return one row per object notification, and one per malformed payload, message or entry.

    Valid rows have ``bucket``, the decoded ``object_key`` and a null ``reason``. Error rows have only
    the reason: ``bad_payload``, ``bad_message`` or ``bad_entry``. An error never affects sibling
    records or entries. Test events and messages without a record list produce no rows.
    """
    exploded = _parse_messages(deliveries).select(
        "delivery_id",
        "received_at",
        "record_no",
        "reason",
        posexplode_outer("entries").alias("entry_no", "entry"),
    )
    extracted = with_columns_evaluated_once(
        exploded.filter(col("entry_no").isNotNull() | col("reason").isNotNull()),
        bucket=extract_as_text(col("entry"), "$.s3.bucket.name"),
        raw_key=extract_as_text(col("entry"), "$.s3.object.key"),
    )
    decoded = with_columns_evaluated_once(
        extracted, object_key=decode_key(col("raw_key"))
    )
    is_valid = col("bucket").isNotNull() & col("object_key").isNotNull()
    return decoded.select(
        *ENTRY_KEY,
        "received_at",
        coalesce("reason", when(~is_valid, "bad_entry")).alias("reason"),
        *[when(is_valid, col(name)).alias(name) for name in OBJECT_ID_COLUMNS],
    )


def get_loader_entries(deliveries: DataFrame) -> DataFrame:
    """Return the entries that the loader handles: metrics file notifications and parse errors."""
    return parse_entries(deliveries).filter(
        col("reason").isNotNull() | _is_metrics_notification()
    )


def get_metrics_notifications(deliveries: DataFrame) -> DataFrame:
    """Return the metrics file notifications, with the ``period`` parsed from each file name."""
    return (
        parse_entries(deliveries)
        .filter(_is_metrics_notification())
        .withColumn("period", period_from_metrics_key(col("object_key")))
        .drop("reason")
    )


def get_dead_letters(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return loader entries that are malformed, or whose object is missing or unreadable in the inspected files."""
    readability = files.select(*OBJECT_ID_COLUMNS, is_readable().alias("is_readable"))
    failure_reason = when(col("is_readable").isNull(), "missing_object").when(
        ~col("is_readable"), "unreadable_object"
    )
    # Parse errors have null join keys. They bypass the join, which would shuffle them all to one task.
    joined = entries.filter(col("reason").isNull()).join(
        readability, list(OBJECT_ID_COLUMNS), "left"
    )
    columns = [*ENTRY_KEY, "reason", *OBJECT_ID_COLUMNS]
    return (
        entries.select(*columns)
        .union(joined.withColumn("reason", failure_reason).select(*columns))
        .filter(col("reason").isNotNull())
    )


def build_object_created_messages(
    objects: DataFrame, region: str = DEFAULT_REGION
) -> DataFrame:
    """Return each object's bucket and key with the JSON ``message`` that the store would send on its creation."""
    entry = struct(
        lit(EVENT_SOURCE).alias("eventSource"),
        lit(region).alias("awsRegion"),
        lit(OBJECT_CREATED).alias("eventName"),
        struct(
            struct(col("bucket").alias("name")).alias("bucket"),
            struct(encode_key(col("object_key")).alias("key")).alias("object"),
        ).alias("s3"),
    )
    return objects.select(
        *OBJECT_ID_COLUMNS, _wrap_single_record(entry).alias("message")
    )


def to_queue_payload(message: Column) -> Column:
    """Wrap a single message in a queue delivery payload."""
    return _wrap_single_record(struct(message.alias("body")))


def _wrap_single_record(record: Column) -> Column:
    return to_json(struct(array(record).alias("Records")))


def _is_metrics_notification() -> Column:
    return is_metrics_key(col("object_key"))


def _parse_records(deliveries: DataFrame) -> DataFrame:
    """Return one row per record with its ``body``, null if empty. A malformed payload has a null ``record_no``."""
    parsed = with_columns_evaluated_once(
        deliveries, parsed=parse_object(col("payload"), _MESSAGE_SCHEMA)
    )
    records = parsed.select(
        "delivery_id",
        "received_at",
        col("parsed").isNull().alias("is_broken"),
        posexplode_outer(extract_array(col("parsed"), "$.Records")).alias(
            "record_no", "record"
        ),
    ).filter(col("is_broken") | col("record_no").isNotNull())
    return with_columns_evaluated_once(
        records, body=nullif(extract_string(col("record"), "$.body"), lit(""))
    )


def _parse_messages(deliveries: DataFrame) -> DataFrame:
    """Parse each record's ``entries``, setting ``reason`` if the payload or message is malformed."""
    outer = col("outer")
    inner = col("inner")
    message = col("message")
    parsed = with_columns_evaluated_once(
        _parse_records(deliveries), outer=parse_object(col("body"), _MESSAGE_SCHEMA)
    )
    parsed = with_columns_evaluated_once(
        parsed, inner=extract_string(outer, "$.Message")
    )
    parsed = with_columns_evaluated_once(
        parsed,
        message=when(inner.isNull(), outer).otherwise(
            parse_object(inner, _MESSAGE_SCHEMA)
        ),
    )

    has_body = col("body").isNotNull()
    entries = (
        when(
            col("is_broken")
            | extract_as_text(message, "$.Event").eqNullSafe(TEST_EVENT),
            None,
        )
        .when(has_body, extract_array(message, "$.Records"))
        .otherwise(array("record"))
    )
    reason = when(col("is_broken"), "bad_payload").when(
        has_body & (message.isNull() | (array_size("entries") == 0)), "bad_message"
    )
    return with_columns_evaluated_once(parsed, entries=entries).withColumn(
        "reason", reason
    )
