"""Parse and format comma-delimited CSV text in which embedded quotes are escaped by doubling.

Spark's CSV source and ``from_csv`` support only one schema and encoding per scan. These expressions
handle any number of columns, so a single scan can read files with different headers.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    decode,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_DELIMITED_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'
_MULTILINE_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
)
_MULTILINE_RECORD_PATTERN = (
    rf"({_MULTILINE_FIELD_PATTERN}(?:,{_MULTILINE_FIELD_PATTERN})*+)\r?\n"
)


def strip_byte_order_mark(content: Column) -> Column:
    """Remove a leading UTF-8 byte order mark (BOM), if present."""
    bom = BYTE_ORDER_MARK.encode()
    has_bom = substring(content, 1, len(bom)) == lit(bom)
    return when(has_bom, substr(content, lit(len(bom) + 1))).otherwise(content)


def decode_text(content: Column, is_utf8: Column) -> Column:
    """Decode bytes as UTF-8 if ``is_utf8``, otherwise as Latin-1, which accepts any byte."""
    return when(is_utf8, content.cast("string")).otherwise(
        decode(content, "ISO-8859-1")
    )


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines."""
    normalized = replace(concat(text, lit("\n")), lit("\r\n"), lit("\n"))
    return array_remove(split(normalized, "\n"), "")


def split_records(text: Column) -> Column:
    """Split text like :func:`split_lines`, but preserve line breaks inside quoted fields."""
    return array_remove(
        regexp_extract_all(concat(text, lit("\n")), lit(_MULTILINE_RECORD_PATTERN), 1),
        "",
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them."""
    unquoted = transform(_extract_raw_fields(line), _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def field_count(line: Column) -> Column:
    """Count the fields in a line, using the comma count as a fast path when there are no quotes."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), array_size(_extract_raw_fields(line))).otherwise(
        comma_count + 1
    )


def normalize_nulls(field: Column, null_values: Iterable[str] = ()) -> Column:
    """Replace empty strings and any of the ``null_values`` with null."""
    return when(~field.isin("", *null_values), field)


def format_line(values: Iterable[Column]) -> Column:
    """Format a CSV record without a line terminator. Nulls become empty fields; values are not trimmed."""
    return concat_ws(",", *[_format_field(value.cast("string")) for value in values])


def _extract_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_DELIMITED_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _format_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))
