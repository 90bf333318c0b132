"""Read and write JSON Lines, the format used to exchange items and messages with other systems."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow import schemas

_PUT_LOG_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write a column of JSON strings to a new folder, one per line, in UTF-8."""
    df.select(column).write.text(path)


def read_item_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a dump of tagged items into the ``item`` column, without validation."""
    return spark.read.text(path).toDF("item")


def write_put_log(puts: DataFrame, path: str) -> None:
    """Write puts to a new folder as JSON Lines. Items are stored as strings to preserve malformed ones."""
    puts.write.options(**_PUT_LOG_OPTIONS).json(path)


def read_put_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a put log written by :func:`write_put_log`."""
    return spark.read.schema(schemas.PUTS_SCHEMA).options(**_PUT_LOG_OPTIONS).json(path)
