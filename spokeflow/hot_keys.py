"""Salted joins for skewed data, where one hot key holds a large share of all rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is
not the case when joining rows to their own aggregate. These helpers salt the join key instead. The other
side is replicated only for the salts that occur for each key, so rare keys cost nothing extra.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, xxhash64

from spokeflow.session import get_shuffle_partitions


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``key``, salting the join key with a hash of ``salt_by``."""
    salted = _add_salt(df, salt_by)
    salted_lookup = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def with_group_min_and_count(
    df: DataFrame, key: str, value_col: str, min_col: str, count_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` and the row count per non-null ``key``, as ``min_col`` and ``count_col``."""
    salted = _add_salt(df, value_col)
    key_window = Window.partitionBy(key)
    per_salt = salted.groupBy(key, "salt").agg(
        F.min(value_col).alias(min_col), count("*").alias(count_col)
    )
    per_key = per_salt.withColumns(
        {
            min_col: F.min(min_col).over(key_window),
            count_col: F.sum(count_col).over(key_window),
        }
    )
    return salted.join(per_key, [key, "salt"]).drop("salt")


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "salt", pmod(xxhash64(salt_by), get_shuffle_partitions(df.sparkSession))
    )
