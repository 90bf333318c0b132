"""Station name expressions. Names match exactly, with no trimming, case folding or normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit

# Key prefix for station items in the keyed table, and the placeholder for null station names.
METRIC_TYPE_PREFIX = "STATION_STATS_"
UNKNOWN_STATION = "unknown"


def is_non_empty_name(name: Column) -> Column:
    """Check whether the name is neither null nor empty. Whitespace-only names count as non-empty."""
    return name.isNotNull() & (name != "")


def fill_null_name(name: Column, placeholder: str = UNKNOWN_STATION) -> Column:
    """Replace a null name with ``placeholder``."""
    return coalesce(name, lit(placeholder))


def metric_type(name: Column) -> Column:
    """Build the second part of the composite key for a station's metrics."""
    return concat(lit(METRIC_TYPE_PREFIX), fill_null_name(name))
