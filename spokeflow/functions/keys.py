"""Object key naming conventions and the key encoding used in bucket notifications."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

# Bucket zones and file name components.
RAW_ZONE = "raw"
METRICS_ZONE = "metrics"
METRICS_FILE_PREFIX = "metrics_"
CSV_SUFFIX = ".csv"

_INVALID_ESCAPE_PATTERN = r"%(?!\p{XDigit}{2})"
_REPLACEMENT_CHARACTER = "\ufffd"


def base_name(path: Column) -> Column:
    """Return the last segment of a path or key."""
    return substring_index(path, "/", -1)


def strip_zone_prefix(key: Column) -> Column:
    """Remove the first segment of a key."""
    return substr(key, instr(key, "/") + 1)


def raw_key(file_name: Column) -> Column:
    """Build the raw zone key for a monthly trip file: ``raw/<name>``."""
    return concat(lit(f"{RAW_ZONE}/"), file_name)


def metrics_key(file_name: Column) -> Column:
    """Build the metrics zone key for a monthly trip file: ``metrics/metrics_<name>``."""
    return concat(lit(f"{METRICS_ZONE}/{METRICS_FILE_PREFIX}"), file_name)


def month_file_name(period: Column) -> Column:
    """Build the trip file name for a month."""
    return concat(period, lit(CSV_SUFFIX))


def is_csv(path: Column) -> Column:
    """Check whether the path ends in ``.csv`` (case-sensitive)."""
    return path.endswith(CSV_SUFFIX)


def is_listed(path: Column) -> Column:
    """Check whether a relative path is a top-level, non-hidden CSV file."""
    return is_csv(path) & ~path.contains("/") & ~path.startswith(".")


def is_metrics_key(key: Column) -> Column:
    """Check whether the key is under ``metrics/``. The loader accepts these regardless of extension."""
    return key.startswith(f"{METRICS_ZONE}/")


def period_from_metrics_key(key: Column) -> Column:
    """Extract the period from a metrics file name without validating it."""
    return replace(replace(base_name(key), lit(METRICS_FILE_PREFIX)), lit(CSV_SUFFIX))


def period_from_raw_key(key: Column) -> Column:
    """Extract the period from a trip file name without validating it."""
    return replace(base_name(key), lit(CSV_SUFFIX))


def encode_key(key: Column) -> Column:
    """URL-encode a key, preserving slashes to match the notification format."""
    return replace(url_encode(key), lit("%2F"), lit("/"))


def decode_key(encoded: Column) -> Column:
    """Reverse :func:`encode_key`, returning null for malformed escapes or invalid UTF-8."""
    # Spark decodes invalid UTF-8 to U+FFFD. Mask existing occurrences so any others indicate invalid bytes.
    masked = regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    has_invalid_utf8 = try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    is_malformed = encoded.contains("%") & (
        encoded.rlike(_INVALID_ESCAPE_PATTERN) | has_invalid_utf8
    )
    return when(~is_malformed, try_url_decode(encoded))
