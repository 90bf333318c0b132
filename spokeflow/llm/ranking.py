"""Global ordering utilities: exact ranks and seeded random keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from spokeflow.scratch import materialize

RANDOM_KEY_BITS = 52
# monotonically_increasing_id() stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33


def seeded_random_key(seed: int, *key_columns: Column | str) -> Column:
    """Return a pseudorandom integer in ``[0, 2 ** RANDOM_KEY_BITS)`` determined only by the seed and key columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 64 - RANDOM_KEY_BITS)


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based global ``rank`` column. The input is read twice, so it should be materialized.

    Range partitions are sorted in parallel, and only their row counts pass through a single task.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_row_id = materialize(
        sorted_df.withColumn("serial", monotonically_increasing_id())
    )
    with_partition_id = with_row_id.withColumn(
        "range_no", shiftright("serial", _ROW_BITS)
    )
    offset = F.sum("count").over(Window.orderBy("range_no")) - col("count")
    partition_offsets = (
        with_partition_id.groupBy("range_no")
        .count()
        .select("range_no", offset.alias("range_start"))
    )
    rank = col("range_start") + col("serial") % (1 << _ROW_BITS)
    return with_partition_id.join(broadcast(partition_offsets), "range_no").select(
        *df.columns, rank.alias("rank")
    )
