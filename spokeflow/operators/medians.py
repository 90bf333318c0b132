"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    shiftright,
    struct,
    try_divide,
)

from spokeflow.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_NUM_BINS = 1024


def lower_medians(
    df: DataFrame, key_cols: Sequence[str], value_col: str, max_sort_size: int = 200_000
) -> DataFrame:
    """Compute each key's median of positive finite values, taking the lower middle value for even counts.

    Spark's ``median`` holds a whole group in one task. This function counts equal values first, and
    sorts a key's distinct values only if there are at most ``max_sort_size`` of them.
    """
    key_cols = list(key_cols)
    value_counts = materialize(
        df.groupBy(*key_cols, col(value_col).alias("low")).agg(count("*").alias("size"))
    )
    large_groups, large_group_count = materialize_with_count(
        value_counts.groupBy(*key_cols)
        .agg(*_bin_aggregates("low"), count("*").alias("distinct"))
        .filter(col("distinct") > max_sort_size)
    )
    small_groups = (
        value_counts.join(large_groups, key_cols, "left_anti")
        if large_group_count
        else value_counts
    )
    median_rank = shiftright(F.sum("size").over(Window.partitionBy(*key_cols)) + 1, 1)
    medians = _find_bin_at_rank(
        small_groups.withColumn("rank", median_rank), key_cols
    ).select(*key_cols, "low")
    if large_group_count:
        medians = medians.union(
            _medians_by_histogram(value_counts, large_groups, key_cols).select(
                *key_cols, "low"
            )
        )
    return medians.withColumnRenamed("low", value_col)


def _medians_by_histogram(
    value_counts: DataFrame, large_groups: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Repeatedly bin each key's range and keep the bin containing the median, until a single value remains."""
    values = value_counts.withColumnRenamed("low", "value")
    value = col("value")
    low = col("low")
    high = col("high")
    # Group by a struct: grouping by its fields would reuse the join's partitioning, so a hot key couldn't be split.
    bin_key = struct(
        *key_cols,
        "rank",
        floor(try_divide(value - low, high - low) * _NUM_BINS).alias("number"),
    )
    ranges = large_groups.withColumn("rank", shiftright(col("size") + 1, 1))
    while True:
        candidates = values.join(ranges.drop("size"), key_cols).filter(
            value.between(low, high)
        )
        bins = candidates.groupBy(bin_key.alias("band")).agg(*_bin_aggregates("value"))
        median_bins = _find_bin_at_rank(
            bins.select("band.*", "low", "high", "size").drop("number"), key_cols
        )
        ranges, metrics = materialize_with_metrics(
            median_bins, wide=count_if(low < high)
        )
        if not metrics["wide"]:
            return ranges


def _bin_aggregates(value_col: str) -> list[Column]:
    return [
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        F.sum("size").alias("size"),
    ]


def _find_bin_at_rank(bins: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the bin containing each key's ``rank``-th value, with ``rank`` made relative to that bin."""
    preceding_count = F.sum("size").over(
        Window.partitionBy(*key_cols).orderBy("low")
    ) - col("size")
    return bins.withColumn("rank", col("rank") - preceding_count).filter(
        col("rank").between(1, col("size"))
    )
