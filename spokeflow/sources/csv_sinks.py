"""Write CSV files with headers to exact paths, for tools that expect a single file instead of a folder."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from spokeflow.frames import quote_identifier
from spokeflow.functions.csv_text import BYTE_ORDER_MARK, format_line
from spokeflow.paths import qualify_path
from spokeflow.scratch import create_scratch_folder, scratch_scope
from spokeflow.sources.files import assemble_files
from spokeflow.sources.listing import list_files

LINES_PER_PIECE = 20_000

# Override Spark's CSV defaults to escape quotes by doubling them and preserve whitespace and NUL characters.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_file(rows: DataFrame, path: str, byte_order_mark: bool = False) -> None:
    """Write all rows to a single UTF-8 file, overwriting any existing file.

    Rows are formatted into part files in parallel; the final step only concatenates their bytes.
    """
    spark = rows.sparkSession
    with scratch_scope(spark):
        staging_dir = qualify_path(spark, create_scratch_folder(spark, "parts"))
        line = format_line(col(quote_identifier(name)) for name in rows.columns)
        rows.select(line).write.mode("append").text(staging_dir, compression="none")
        part_files = list_files(spark, staging_dir, deep=False).filter(
            col("uri").endswith(".txt")
        )
        header_df = spark.range(1, numPartitions=1).select(
            lit(0).alias("piece_no"),
            lit(_encode_header(rows.columns, byte_order_mark)).alias("content"),
        )
        pieces = header_df.unionByName(
            part_files.select(lit(1).alias("piece_no"), "uri"), allowMissingColumns=True
        )
        assemble_files(pieces.withColumn("target", lit(qualify_path(spark, path))))


def write_csv_files(
    files: DataFrame,
    rows: DataFrame,
    target: Column,
    columns: Sequence[str],
    byte_order_mark: bool = False,
) -> DataFrame:
    """Write each of ``files`` with the rows that match its ``target`` URI, and return each written ``uri``.

    A file without rows gets only the header. Lines are range-partitioned and sorted for deterministic
    output, then concatenated into large pieces in parallel. Only copying a file's pieces runs in a single task.
    """
    line = concat(
        format_line(col(quote_identifier(name)) for name in columns), lit("\n")
    )
    lines = rows.select(target.alias("target"), line.alias("line"))
    sorted_lines = lines.repartitionByRange("target", "line").sortWithinPartitions(
        "target", "line"
    )
    numbered_lines = sorted_lines.withColumn("serial", monotonically_increasing_id())
    pieces = numbered_lines.groupBy(
        "target", expr(f"serial div {LINES_PER_PIECE}").alias("piece_no")
    ).agg(
        array_join(sort_array(collect_list("line")), "").cast("binary").alias("content")
    )
    return assemble_files(
        pieces.union(
            files.select(target, lit(-1), lit(_encode_header(columns, byte_order_mark)))
        )
    )


def _encode_header(columns: Sequence[str], byte_order_mark: bool) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return ((BYTE_ORDER_MARK if byte_order_mark else "") + buffer.getvalue()).encode()
