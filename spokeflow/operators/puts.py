"""Encode and decode keyed table items as type-tagged JSON, the key-value store's wire format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from spokeflow.frames import with_columns_evaluated_once, latest_per_key
from spokeflow.functions.json_text import parse_object, extract_string
from spokeflow.functions.names import is_non_empty_name
from spokeflow.functions.numbers import whole_number
from spokeflow.operators.versions import ChangeLog
from spokeflow.schemas import COUNTS, ITEM_COLUMNS, ITEM_KEY, METRICS_COLUMNS

# The type tag of each attribute: "S" for a string, "N" for a number encoded as a string.
TYPE_TAGS = {
    "date": "S",
    "metric_type": "S",
    "station_name": "S",
    "departure_count": "N",
    "return_count": "N",
}
_ITEM_SCHEMA = ", ".join(
    f"{name} STRUCT<{tag}: VARIANT>" for name, tag in TYPE_TAGS.items()
)

# When several puts have the same key, the put that sorts last by these columns takes precedence.
PUT_VERSION_COLUMNS = ("written_at", "put_id")


def encode_items(items: DataFrame) -> DataFrame:
    """Return each item's key and its type-tagged JSON ``item``, omitting null attributes."""

    def encode_attribute(name: str) -> Column:
        value = struct(col(name).cast("string").alias(TYPE_TAGS[name]))
        return when(col(name).isNotNull(), value).alias(name)

    item_json = to_json(
        struct(*map(encode_attribute, TYPE_TAGS)), {"ignoreNullFields": "true"}
    )
    return items.select(*ITEM_KEY, item_json.alias("item"))


def decode_items(puts: DataFrame) -> DataFrame:
    """Decode each type-tagged JSON ``item``, adding typed attribute columns and a ``status``.

    The status is ``bad_json``, ``bad_key``, ``bad_count`` or ``ok``. Missing or incorrectly tagged
    attributes are null, and all attributes are null unless the status is ``ok``.
    """
    parsed = with_columns_evaluated_once(
        puts, parsed=parse_object(col("item"), _ITEM_SCHEMA)
    )
    extracted = with_columns_evaluated_once(
        parsed,
        **{
            name: extract_string(col("parsed"), f"$.{name}.{tag}")
            for name, tag in TYPE_TAGS.items()
        },
    )
    typed_cols = {name: col(name) for name in TYPE_TAGS} | {
        name: whole_number(col(name)) for name in COUNTS
    }
    invalid_departures, invalid_returns = (
        col(name).isNotNull() & typed_cols[name].isNull() for name in COUNTS
    )
    status = (
        when(col("parsed").isNull(), "bad_json")
        .when(
            ~is_non_empty_name(col("date")) | ~is_non_empty_name(col("metric_type")),
            "bad_key",
        )
        .when(invalid_departures | invalid_returns, "bad_count")
        .otherwise("ok")
    )
    attributes = {
        name: when(is_valid_item(), value) for name, value in typed_cols.items()
    }
    return (
        with_columns_evaluated_once(extracted, status=status)
        .withColumns(attributes)
        .drop("parsed")
    )


def is_valid_item() -> Column:
    """Return whether a decoded item passed validation and can be stored."""
    return col("status") == "ok"


def fill_missing_counts(decoded_puts: DataFrame) -> DataFrame:
    """Fill the missing counts of valid items with 0, matching the export."""
    return decoded_puts.withColumns(
        {name: when(is_valid_item(), coalesce(name, lit(0))) for name in COUNTS}
    )


def get_latest_writes(decoded_puts: DataFrame) -> DataFrame:
    """Return the item from the most recently sent valid put for each key."""
    written_at = col("sent_at").alias("written_at")
    valid_puts = decoded_puts.filter(is_valid_item()).select(
        *ITEM_COLUMNS, written_at, "put_id"
    )
    return latest_per_key(valid_puts, ITEM_KEY, PUT_VERSION_COLUMNS)


def build_item_history(decoded_puts: DataFrame) -> DataFrame:
    """Build each item's version history from the valid puts, with a validity interval per version."""
    valid_puts = decoded_puts.filter(is_valid_item()).select(
        *ITEM_COLUMNS, "sent_at", "put_id"
    )
    return ChangeLog(
        ITEM_KEY, METRICS_COLUMNS, time="sent_at", tiebreak="put_id"
    ).history(valid_puts)
