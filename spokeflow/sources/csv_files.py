"""Read CSV files in bulk when encoding, header and validity vary by file.

:func:`inspect_csv` profiles each file, and :func:`read_rows` then selects columns by header name.
Each builds a single query plan over a DataFrame of files, regardless of the number of schemas.

File sizes can be heavily skewed, so a large file, loose or packed, is read in parallel through Spark's
text source. Every other file is a single row and can be profiled without a shuffle.
"""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    array_size,
    bool_and,
    col,
    count,
    explode_outer,
    get,
    greatest,
    is_valid_utf8,
    lit,
    map_from_arrays,
    min_by,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    transform_values,
    when,
    zeroifnull,
)

from spokeflow.frames import with_columns_evaluated_once, estimate_scan_bytes
from spokeflow.functions import csv_text
from spokeflow.scratch import materialize, materialize_with_metrics
from spokeflow.session import task_count
from spokeflow.sources.files import transform_by_storage_type, read_lines, split_by_size

LINES_PER_BATCH = 5_000
LARGE_FILE_BYTES = 64 * 1024 * 1024
_MAX_VALUE_BYTES = 2**31 - 1
_BYTES_PER_SCAN_TASK = 128 * 1024 * 1024


def inspect_csv(
    files: DataFrame,
    latin1_fallback: bool = False,
    multi_line: bool = False,
    all_small: bool = False,
) -> DataFrame:
    """Add file-level metadata and validation columns to a DataFrame of files.

    * ``header``: the column names as they appear in the file.
    * ``is_utf8``: whether the entire file is valid UTF-8.
    * ``problem``: null if the file is readable, otherwise ``no_header``, ``long_row`` or ``not_utf8``. With
      ``latin1_fallback``, a file with invalid UTF-8 is accepted and decoded entirely as Latin-1.
    * ``data_rows``: the number of non-empty lines after the header, or null if the file is unreadable.

    By default, each line is a record. ``multi_line`` allows line breaks inside quotes but makes files
    unsplittable, because a task cannot tell whether its split starts inside a quoted field.

    Set ``all_small`` to skip the large-file check when all files are packed and within :func:`small_file_limit`.
    """
    small_df, large_df = (
        (files, None)
        if all_small
        else split_by_size(files, small_file_limit(multi_line))
    )
    profiled_df = _profile_packed_files(
        small_df.withColumn("multi_line", lit(multi_line))
    )
    if large_df is not None:
        if multi_line:
            raise ValueError(
                f"{large_df.first()['uri']} is too large to be read in one piece"
            )
        profiled_df = profiled_df.unionByName(
            _profile_loose_files(large_df), allowMissingColumns=True
        )
    header_names = csv_text.split_fields(col("header_line"))
    problem = when(col("header").isNull(), "no_header").when(
        col("widest") > array_size("header"), "long_row"
    )
    if not latin1_fallback:
        problem = problem.when(~col("is_utf8"), "not_utf8")
    return (
        with_columns_evaluated_once(
            profiled_df,
            header=transform(header_names, lambda name: csv_text.normalize_nulls(name)),
        )
        .withColumn("problem", problem)
        .withColumn(
            "data_rows", when(is_readable(), col("line_count").cast("bigint") - 1)
        )
        .drop("header_line", "widest", "line_count")
    )


def small_file_limit(multi_line: bool) -> int:
    """Return the maximum size in bytes of a file that is read without splitting."""
    return _MAX_VALUE_BYTES if multi_line else LARGE_FILE_BYTES


def materialize_files(files: DataFrame) -> DataFrame:
    """Materialize inspected files so that later reads do not repeat file discovery or validation."""
    return _with_lines(materialize(files.drop("lines")))


def materialize_files_with_metrics(
    files: DataFrame, /, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize inspected files and compute aggregate metrics in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        files.drop("lines"), **metric_exprs
    )
    return _with_lines(materialized_df), metrics


def is_readable() -> Column:
    """Return whether an inspected file is readable. Each file is accepted or rejected as a whole."""
    return col("problem").isNull()


def get_skipped_files(
    files: DataFrame, name: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return the ``name`` columns and ``problem`` of each inspected file that is unreadable."""
    return files.filter(~is_readable()).select(*name, "problem")


def has_columns(*names: str) -> Column:
    """Return whether an inspected file's header contains an exact match for every name in ``names``."""
    return array_size(array_except(lit(list(names)), "header")) == 0


def read_fields(
    files: DataFrame, keep: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Return the ``keep`` columns and parsed ``fields`` for each data row in the readable files.

    With ``keep_empty``, each unreadable or empty file produces one row with null fields, so reporting
    on all files does not require a second pass or a join.
    """
    if not keep_empty:
        files = files.filter(is_readable())
    batches_df = transform_by_storage_type(
        files,
        partial(_read_packed_lines, keep=keep),
        partial(_read_loose_lines, keep=keep),
    )
    explode = explode_outer if keep_empty else F.explode
    lines_df = batches_df.select(*keep, explode("lines").alias("line"))
    return with_columns_evaluated_once(
        lines_df, fields=csv_text.split_fields(col("line"))
    ).drop("line")


def read_rows(
    files: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    keep_empty: bool = False,
    rest: str | None = None,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Union the readable files by header name, returning ``columns`` as strings along with the ``keep`` columns.

    Missing columns, missing trailing fields, empty fields and ``null_values`` are all read as null.
    ``rest`` names a map column for the unrequested columns; header names must then be non-empty and unique.
    """

    def get_column_index(name: Column) -> Column:
        return array_position("header", name).cast("int") - 1

    def get_field_value(field_index: Column) -> Column:
        return csv_text.normalize_nulls(get("fields", field_index), null_values)

    requested_cols = lit(list(columns))
    index_exprs = {"places": transform(requested_cols, get_column_index)}
    if rest:
        extra_cols = array_except("header", requested_cols)
        index_exprs["other_places"] = map_from_arrays(
            extra_cols, transform(extra_cols, get_column_index)
        )
    records_df = read_fields(
        with_columns_evaluated_once(files, **index_exprs),
        [*keep, *index_exprs],
        keep_empty,
    )
    value_exprs = [
        get_field_value(col("places")[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    if rest:
        value_exprs.append(
            transform_values(
                "other_places", lambda _, field_index: get_field_value(field_index)
            ).alias(rest)
        )
    return records_df.select(*keep, *value_exprs)


def _with_lines(packed: DataFrame) -> DataFrame:
    text = csv_text.decode_text(
        csv_text.strip_byte_order_mark(col("content")), col("is_utf8")
    )
    lines = when(col("multi_line"), csv_text.split_records(text)).otherwise(
        csv_text.split_lines(text)
    )
    return with_columns_evaluated_once(packed, lines=lines)


def _profile_packed_files(files: DataFrame) -> DataFrame:
    utf8_checked_df = with_columns_evaluated_once(
        files, is_utf8=is_valid_utf8(col("content").cast("string"))
    )
    return with_columns_evaluated_once(
        _with_lines(utf8_checked_df),
        header_line=get("lines", 0),
        line_count=array_size("lines"),
        widest=array_max(transform("lines", csv_text.field_count)),
    )


def _profile_loose_files(files: DataFrame) -> DataFrame:
    """Aggregate line statistics per file and materialize them to avoid rescanning downstream.

    Lines are first grouped by length and prefix, which also shows whether the header may recur as a data row.
    """
    line = col("line")
    grouped_lines = read_lines(files.select("uri", "size")).groupBy(
        "uri", octet_length(line), substring(line, 1, 3)
    )
    group_stats_df = grouped_lines.agg(
        bool_and(is_valid_utf8(line.cast("string"))).alias("is_utf8"),
        F.min(struct("position", "line")).alias("first"),
        count("*").alias("line_count"),
        F.max(csv_text.field_count(csv_text.decode_text(line, lit(False)))).alias(
            "widest"
        ),
    )
    file_stats_df = group_stats_df.groupBy("uri").agg(
        bool_and("is_utf8").alias("is_utf8"),
        F.min("first")["line"].alias("header_bytes"),
        min_by(col("line_count") > 1, "first").alias("header_may_recur"),
        F.sum("line_count").alias("line_count"),
        F.max("widest").alias("widest"),
    )
    header_line = csv_text.decode_text(col("header_bytes"), col("is_utf8"))
    profiled_df = files.join(
        file_stats_df.withColumn("header_line", header_line), "uri", "left"
    )
    return materialize(profiled_df.fillna({"is_utf8": True}))


def _read_packed_lines(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return data lines in size-limited batches, repartitioning if the scan is too small to use all cores."""
    last_line = greatest(col("data_rows") + 1, lit(2))
    batch_starts = sequence(lit(2), last_line.cast("int"), lit(LINES_PER_BATCH))
    batch_lines = when(
        is_readable(), F.slice("lines", col("first_line"), LINES_PER_BATCH)
    )
    batch_starts_df = files.withColumn("first_line", F.explode(batch_starts))
    batches_df = with_columns_evaluated_once(batch_starts_df, lines=batch_lines).select(
        *keep, "lines"
    )
    num_tasks = task_count(files.sparkSession)
    return (
        batches_df
        if estimate_scan_bytes(files) > num_tasks * _BYTES_PER_SCAN_TASK
        else batches_df.repartition(num_tasks)
    )


def _read_loose_lines(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one batch per data line, plus one null batch for each file with no data rows.

    A task cannot identify the first line of a file, so all lines equal to the header are filtered out.
    If the header may recur, its occurrences are counted and all but one are restored as data rows.
    """
    required_cols = dict.fromkeys(
        [*keep, "uri", "size", "is_utf8", "header_bytes", "header_may_recur"]
    )
    has_rows = zeroifnull("data_rows") > 0
    is_header = col("line") == col("header_bytes")
    non_empty_df = files.filter(has_rows).select(*required_cols)
    header_counts_df = (
        read_lines(non_empty_df.filter("header_may_recur"))
        .filter(is_header)
        .groupBy("uri")
        .count()
    )
    repeated_headers_df = non_empty_df.join(
        header_counts_df.filter("count > 1"), "uri"
    ).select("*", F.explode(sequence(lit(2), "count")))

    def to_batches(df: DataFrame, line_col: str) -> DataFrame:
        return df.select(
            *keep,
            array(csv_text.decode_text(col(line_col), col("is_utf8"))).alias("lines"),
        )

    batches_df = to_batches(read_lines(non_empty_df).filter(~is_header), "line").union(
        to_batches(repeated_headers_df, "header_bytes")
    )
    return batches_df.unionByName(
        files.filter(~has_rows).select(*keep), allowMissingColumns=True
    )
