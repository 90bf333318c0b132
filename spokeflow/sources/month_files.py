"""Read the monthly trip files that are pending upload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    lit,
    regexp_extract,
    sha2,
    split,
)

from spokeflow import schemas
from spokeflow.functions.keys import month_file_name
from spokeflow.paths import qualify_path
from spokeflow.scratch import create_scratch_folder
from spokeflow.sources.files import assemble_files, is_packed_location, open_folder
from spokeflow.sources.listing import list_files

_MONTH_PART_FILE_PATTERN = r"\Aperiod=(\d{4}-\d\d)/part-[^/]*\.csv\z"


def open_month_files(
    spark: SparkSession, location: str, bucket: str | None = None
) -> DataFrame:
    """Return the files pending upload, keyed by ``bucket`` and ``file_name``.

    A folder must have one subfolder per bucket, unless ``bucket`` sets the destination for all files. Part files
    that an ingest wrote to ``period=yyyy-MM/`` are concatenated into ``yyyy-MM.csv`` in scratch space.
    """
    if is_packed_location(location):
        return spark.read.schema(schemas.PACKED_MONTH_FILES_SCHEMA).parquet(location)
    bucket_and_name = (
        split("file_path", "/", 2)
        if bucket is None
        else array(lit(bucket), "file_path")
    )
    all_files = open_folder(spark, location).withColumns(
        {"bucket": get(bucket_and_name, 0), "file_name": get(bucket_and_name, 1)}
    )
    standalone_files = all_files.filter(~col("file_name").contains("/")).drop(
        "file_path"
    )
    parts = all_files.filter(col("file_name").rlike(_MONTH_PART_FILE_PATTERN))
    if parts.isEmpty():
        return standalone_files
    merged_files = _merge_part_files(
        parts.withColumn(
            "file_name",
            month_file_name(regexp_extract("file_name", _MONTH_PART_FILE_PATTERN, 1)),
        )
    )
    if duplicate := standalone_files.join(
        merged_files, ["bucket", "file_name"], "left_semi"
    ).first():
        raise ValueError(
            f"{location} has {duplicate['file_name']} both as a file and as a folder of parts"
        )
    return standalone_files.unionByName(merged_files)


def _merge_part_files(parts: DataFrame) -> DataFrame:
    spark = parts.sparkSession
    folder = qualify_path(spark, create_scratch_folder(spark, "months"))
    parts = parts.withColumn(
        "target", concat_ws("/", lit(folder), sha2("bucket", 256), "file_name")
    )
    assemble_files(parts.select("target", "uri"), one_header=True)
    metadata = parts.select(
        col("target").alias("uri"), "bucket", "file_name"
    ).distinct()
    return list_files(spark, folder).join(metadata, "uri")
