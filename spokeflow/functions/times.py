"""Date and wall-clock timestamp expressions. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    hour,
    lit,
    octet_length,
    regexp_extract,
    rpad,
    substring,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN}|\z))(?:{_UTC_OFFSET_PATTERN})?\z"
)
# Even try_to_timestamp throws if the year overflows the timestamp range.
_EXTENDED_YEAR_PATTERN = r"(?<!\d)[+-]\d{6}"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or timestamp; return null if invalid. UTC offsets are accepted but ignored."""
    without_offset = when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1),
    )
    return (
        when(_has_standard_format(text), text)
        .otherwise(without_offset)
        .try_cast("timestamp_ntz")
    )


def _has_standard_format(text: Column) -> Column:
    """Check whether a cast must either parse the text as ``yyyy-MM-dd HH:mm:ss`` or reject it.

    Nearly all timestamps use this format, and checking a few bytes instead of the regex halves parsing time.
    """
    raw_bytes = text.cast("binary")
    separators = concat(*[substring(raw_bytes, pos, 1) for pos in (5, 8, 14, 17)])
    ends_in_digit = substring(raw_bytes, 19, 1).between(b"0", b"9")
    return (
        (octet_length(text) == 19)
        & (text >= "0001")
        & (separators == b"--::")
        & ends_in_digit
    )


def parse_time_with_format(text: Column, pattern: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern with no time zone fields; return null if invalid."""
    # Parse as UTC to avoid daylight saving time gaps.
    utc_text = when(~text.rlike(_EXTENDED_YEAR_PATTERN), concat(text, lit(" Z")))
    time = to_utc_timestamp_ntz(try_to_timestamp(utc_text, lit(f"{pattern} X")))
    return when(year(time).between(1, 9999), time)


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))


def format_with_microseconds(time: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ``, or its string cast, as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = time.cast("string")
    return concat(
        substring(text, 1, 19), lit("."), rpad(substring(text, 21, 6), 6, "0")
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; return null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def month_period(time: Column) -> Column:
    """Return the ``yyyy-MM`` period of a date or ``TIMESTAMP_NTZ``."""
    return substring(time.cast("date").cast("string"), 1, 7)


def period_to_month_index(period: Column) -> Column:
    """Convert a ``yyyy-MM`` period to an index in which consecutive months differ by one."""
    return substring(period, 1, 4).cast("int") * 12 + substring(period, 6, 2).cast(
        "int"
    )


def hour_start(time: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    return timestamp_add("HOUR", hour(time), time.cast("date").cast("timestamp_ntz"))


def iso_weekday(time: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(time) + 1


def is_weekend(time: Column) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return iso_weekday(time) >= 6


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from one ``TIMESTAMP_NTZ`` to a later one."""
    return (end - start).cast("bigint")
