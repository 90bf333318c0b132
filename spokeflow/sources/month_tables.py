"""Cleaned trips partitioned by month. Each writer overwrites only the months in its input and returns them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, concat, lit
from pyspark.sql.types import StructType

from spokeflow.frames import quote_identifier
from spokeflow.functions.csv_text import BYTE_ORDER_MARK
from spokeflow.functions.keys import month_file_name
from spokeflow.paths import qualify_path
from spokeflow.scratch import materialize_with_metrics, observe
from spokeflow.sources.csv_sinks import CSV_OPTIONS, write_csv_files
from spokeflow.sources.tables import replacing_partitions


def repartition_by_month(trips: DataFrame) -> DataFrame:
    """Rebalance trips by month before writing. Adaptive query execution splits skewed partitions."""
    return trips.hint("rebalance", "period")


def write_months(trips: DataFrame, path: str) -> list[str]:
    """Write trips as Parquet in ``period=yyyy-MM`` partitions."""
    return _write_month_partitions(trips, lambda writer: writer.parquet(path))


def read_months(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by :func:`write_months`. ``schema`` is required only if the table may be empty."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_month(
    spark: SparkSession, path: str, period: str, schema: StructType | None = None
) -> DataFrame:
    """Read one month's trips using partition pruning, and drop the ``period`` column."""
    return (
        read_months(spark, path, schema).filter(col("period") == period).drop("period")
    )


def write_month_csv(trips: DataFrame, path: str) -> list[str]:
    """Write trips as UTF-8 CSV with a header and byte order mark (BOM) in ``period=yyyy-MM`` partitions."""
    # Spark has no BOM option, so prepend it to the first column name, which starts every file.
    first_column = next(name for name in trips.columns if name != "period")
    formatted_trips = trips.withColumn("departure", col("departure").cast("string"))
    trips_with_bom = formatted_trips.withColumnRenamed(
        first_column, BYTE_ORDER_MARK + first_column
    )
    return _write_month_partitions(
        trips_with_bom, lambda writer: writer.csv(path, **CSV_OPTIONS)
    )


def read_month_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read the leading ``columns`` and ``period`` from files written by :func:`write_month_csv`."""
    schema = ", ".join(
        f"{quote_identifier(name)} STRING" for name in [*columns, "period"]
    )
    raw_df = spark.read.schema(schema).csv(path, multiLine=multi_line, **CSV_OPTIONS)
    return raw_df.withColumn("departure", col("departure").cast("timestamp_ntz"))


def write_month_files(trips: DataFrame, path: str) -> list[str]:
    """Write each month as a single ``yyyy-MM.csv`` file, the format used for uploads.

    A single task writes each file, so this suits one site's data but does not scale to a whole network.
    """
    trips, metrics = materialize_with_metrics(trips, months=collect_set("period"))
    folder = qualify_path(trips.sparkSession, path)
    target = concat(lit(f"{folder}/"), month_file_name(col("period")))
    columns = [name for name in trips.columns if name != "period"]
    write_csv_files(
        trips.select("period").distinct(), trips, target, columns, byte_order_mark=True
    )
    return sorted(metrics["months"])


def _write_month_partitions(
    trips: DataFrame, save: Callable[[DataFrameWriter], None]
) -> list[str]:
    trips, observation = observe(
        repartition_by_month(trips), months=collect_set("period")
    )
    save(replacing_partitions(trips, "period"))
    return sorted(observation.get["months"])
