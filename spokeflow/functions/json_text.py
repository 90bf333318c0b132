"""Parse semi-structured JSON as ``VARIANT`` so that one unexpected value does not affect other fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_object(text: Column, fallback_schema: str) -> Column:
    """Parse a complete JSON object, returning null for any other input.

    The variant parser rejects duplicate keys and very long strings. Such objects are first projected onto
    ``fallback_schema``, a schema with ``VARIANT`` leaves, keeping the last value of each duplicate key.
    """
    projected_json = to_json(
        from_json(text, fallback_schema, _STRICT_JSON_OPTIONS),
        {"ignoreNullFields": "true"},
    )
    return when(
        _is_complete_object(text),
        coalesce(try_parse_json(text), try_parse_json(projected_json)),
    )


def extract_as_text(value: Column, path: str) -> Column:
    """Extract the value at ``path`` as a string, or null if it is missing or JSON null."""
    return try_variant_get(value, path, "string")


def extract_string(value: Column, path: str) -> Column:
    """Extract the JSON string at ``path``, or null for any other type."""
    value_type = schema_of_variant(try_variant_get(value, path, "variant"))
    return when(value_type == "STRING", extract_as_text(value, path))


def extract_array(value: Column, path: str) -> Column:
    """Extract the JSON array at ``path``, or null for any other type."""
    return try_variant_get(value, path, "array<variant>")


def _is_complete_object(text: Column) -> Column:
    """Check for exactly one JSON object. Parsers ignore trailing text, so a hash sentinel must parse as the next value."""
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"parts":['), text, lit(',{"end_mark":"'), sentinel, lit('"}]}')
    )
    parts = from_json(
        wrapped, "parts ARRAY<STRUCT<end_mark: STRING>>", _STRICT_JSON_OPTIONS
    )["parts"]
    return ltrim(text, lit(" \t\r\n")).startswith("{") & (
        get(parts, 1)["end_mark"] == sentinel
    )
