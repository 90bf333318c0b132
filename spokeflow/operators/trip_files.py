"""Read and profile raw trip exports, whose encodings and headers vary between files."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    from_json,
    get,
    lit,
    lower,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    max_by,
    min_by,
    nullif,
    octet_length,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zeroifnull,
)

from spokeflow.frames import with_columns_evaluated_once, quote_identifier
from spokeflow.functions.csv_text import normalize_nulls
from spokeflow.functions.keys import is_listed
from spokeflow.functions.numbers import decimal_number, whole_number
from spokeflow.functions.times import parse_time, format_with_microseconds
from spokeflow.hot_keys import salted_lookup_join
from spokeflow.operators.trips import clean_trips
from spokeflow.schemas import INGESTED_COLUMNS, TRIP_COLUMNS
from spokeflow.scratch import materialize, materialize_with_metrics, observe
from spokeflow.sources.csv_files import (
    inspect_csv,
    is_readable,
    read_fields,
    read_rows,
    materialize_files,
    materialize_files_with_metrics,
    small_file_limit,
)
from spokeflow.sources.files import split_by_size


def inspect_exports(
    files: DataFrame, multi_line: bool = False, all_small: bool = False
) -> DataFrame:
    """Inspect the listed files in a drop folder, falling back to Latin-1 for those that aren't UTF-8."""
    listed_files = files.filter(is_listed(col("file_path")))
    return inspect_csv(
        listed_files, latin1_fallback=True, multi_line=multi_line, all_small=all_small
    )


def materialize_exports(
    files: DataFrame, multi_line: bool, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Inspect and materialize the listed files in a drop folder, and compute aggregates over them.

    Finding large files in a packed table requires a full content scan. They are therefore counted in the
    pass that materializes the small files, and the table is rescanned only if there are any.
    """
    if "content" not in files.columns:
        return materialize_files_with_metrics(
            inspect_exports(files, multi_line), **aggregates
        )
    listed_files = files.filter(is_listed(col("file_path")))
    size_limit = small_file_limit(multi_line)
    is_large = zeroifnull(octet_length("content")) > size_limit
    observed_files, observation = observe(listed_files, large=count_if(is_large))
    small_files, metrics = materialize_files_with_metrics(
        inspect_exports(observed_files.filter(~is_large), multi_line, all_small=True),
        **aggregates,
    )
    if not observation.get["large"]:
        return small_files, metrics
    _, large_files = split_by_size(listed_files, size_limit)
    all_files = small_files.unionByName(
        materialize_files(inspect_exports(large_files, multi_line)),
        allowMissingColumns=True,
    )
    return all_files, dict(zip(aggregates, all_files.agg(*aggregates.values()).first()))


def lowercase_headers(files: DataFrame) -> DataFrame:
    """Lowercase the column names of inspected files, without trimming, and make them unique.

    The first occurrence keeps its name. Duplicates get a positional suffix, as in ``note_Column3``, whose
    capital letter prevents collisions with the lowercased names.
    """

    def make_unique(name: Column, index: Column) -> Column:
        is_first = array_position("header", name) == index + 1
        return when(is_first, name).otherwise(concat(name, lit("_Column"), index + 1))

    lowercased = with_columns_evaluated_once(
        files, header=transform("header", lambda name: coalesce(lower(name), lit("")))
    )
    return with_columns_evaluated_once(
        lowercased, header=transform("header", make_unique)
    )


def has_duplicate_column() -> Column:
    """Check whether a readable file has duplicate column names, ignoring case and unnamed columns."""
    return is_readable() & (
        array_size(array_distinct(_lowercase_column_names()))
        < array_size(_lowercase_column_names())
    )


def has_departure_column() -> Column:
    """Check whether a readable file has a departure column, ignoring case."""
    return is_readable() & array_contains(_lowercase_column_names(), "departure")


def encoding_name() -> Column:
    """Return the encoding used to read an inspected export."""
    return when(col("is_utf8"), "utf-8").otherwise("latin-1")


def read_trips_with_extra(
    files: DataFrame, keep: Sequence[str] = (), null_values: Sequence[str] = ()
) -> DataFrame:
    """Read inspected files into a fixed schema, matching columns by lowercased header.

    Non-standard columns are collected in the ``extra`` map.
    """
    return read_rows(
        lowercase_headers(files),
        TRIP_COLUMNS,
        keep,
        rest="extra",
        null_values=null_values,
    )


def with_extra_as_json(trips: DataFrame) -> DataFrame:
    """Serialize the non-null entries of ``extra`` as a JSON object sorted by key, or null if there are none."""
    non_null_entries = sort_array(
        map_entries(map_filter("extra", lambda _, value: value.isNotNull()))
    )
    extra_json = when(size("extra") > 0, to_json(map_from_entries(non_null_entries)))
    return with_columns_evaluated_once(trips, extra=extra_json).withColumn(
        "extra", nullif("extra", lit("{}"))
    )


def count_column_values(ingested: DataFrame, group_column: str) -> DataFrame:
    """Count non-null value frequencies per group and input column of ingested trips read back as strings."""
    standard_values = map_from_arrays(lit(list(TRIP_COLUMNS)), array(*TRIP_COLUMNS))
    extra_values = from_json(coalesce("extra", lit("{}")), "MAP<STRING, STRING>")
    formatted = ingested.withColumn(
        "departure", format_with_microseconds(col("departure"))
    )
    cells = formatted.select(
        group_column,
        explode(map_concat(standard_values, extra_values)).alias(
            "column_name", "value"
        ),
    )
    return (
        cells.filter(col("value").isNotNull())
        .groupBy(*cells.columns)
        .agg(count("*").alias("occurrences"))
    )


def build_file_report(files: DataFrame) -> DataFrame:
    """Report the load status, encoding and row counts of every file in a drop folder."""
    inspected_files = lowercase_headers(inspect_exports(files)).withColumns(
        {
            "status": coalesce("problem", lit("loaded")),
            "encoding": when(is_readable(), encoding_name()),
            "rows_loaded": col("data_rows"),
        }
    )
    file_columns = ["file_path", "status", "encoding", "rows_loaded"]
    rows_kept = when(col("status") == "loaded", count(parse_time(col("departure"))))
    listed_report = (
        read_rows(inspected_files, ["departure"], file_columns, keep_empty=True)
        .groupBy(*file_columns)
        .agg(rows_kept.alias("rows_kept"))
    )
    unlisted_files = files.filter(~is_listed(col("file_path")))
    return listed_report.unionByName(
        unlisted_files.select("file_path", lit("not_listed").alias("status")),
        allowMissingColumns=True,
    )


def count_cross_file_duplicates(files: DataFrame) -> DataFrame:
    """Count each inspected file's ``trips`` and how many also appear in an older file (``already_held``).

    Ingestion double-counts these. Only rows it would keep are compared, on all columns and regardless of
    file layout. Modification time ties go to the smallest path. ``is_copy`` flags files with no new trips.
    """
    file_columns = ["modified_at", "file_path"]
    trips = clean_trips(with_extra_as_json(read_trips_with_extra(files, file_columns)))
    digest = sha2(
        to_json(array(*[col(name).cast("string") for name in INGESTED_COLUMNS])), 256
    )
    digest_counts = materialize(
        trips.groupBy(unhex(digest).alias("digest"), *file_columns).count()
    )
    oldest_files = digest_counts.groupBy("digest").agg(
        min_by("file_path", struct(*file_columns)).alias("oldest")
    )
    duplicate_count = when(col("file_path") != col("oldest"), col("count")).otherwise(0)
    grouped_by_file = salted_lookup_join(
        digest_counts, oldest_files, "digest", "file_path"
    ).groupBy("file_path")
    counts = grouped_by_file.agg(
        F.sum("count").alias("trips"), F.sum(duplicate_count).alias("already_held")
    )
    return counts.withColumn("is_copy", col("already_held") == col("trips"))


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each inspected file, with its range if numeric."""
    value = col("value")
    cells = with_columns_evaluated_once(
        _explode_cells(files), number=decimal_number(value)
    )
    column_stats = cells.groupBy("file_path", "column_no", "column_name").agg(
        count(value).alias("filled"),
        count(when(col("number").isNotNull(), whole_number(value))).alias("whole"),
        count("number").alias("numeric"),
        F.min("number").alias("smallest"),
        F.max("number").alias("largest"),
    )
    is_numeric = (col("filled") > 0) & (col("numeric") == col("filled"))
    inferred_type = (
        when(~is_numeric, "string")
        .when(col("whole") == col("filled"), "bigint")
        .otherwise("double")
    )
    return column_stats.select(
        "file_path",
        "column_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        "filled",
        *[when(is_numeric, col(name)).alias(name) for name in ("smallest", "largest")],
    )


def read_with_inferred_schema(files: DataFrame) -> DataFrame:
    """Read inspected files, casting each column to the narrowest type that fits across all files."""
    files = lowercase_headers(files)
    widening_order = ["bigint", "double", "string"]
    type_rank = when(
        col("filled") > 0, array_position(lit(widening_order), col("inferred_type"))
    )
    widest_types = (
        infer_column_types(files)
        .groupBy("column_name")
        .agg(max_by("inferred_type", type_rank))
    )
    types = dict(sorted(widest_types.collect()))
    return read_rows(files, list(types)).select(
        *[col(quote_identifier(name)).cast(types[name] or "string") for name in types]
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Report file coverage, spelling and position variants, and completeness per lowercased column name."""
    is_first_column = col("column_no") == 0
    # If a file repeats a column name, use only the most populated column to avoid double-counting rows.
    completeness_window = Window.partitionBy("file_path", lower("spelling")).orderBy(
        desc("filled"), "column_no"
    )
    column_stats, totals = materialize_with_metrics(
        _explode_cells(files)
        .groupBy(
            "file_path", "data_rows", "column_no", col("column_name").alias("spelling")
        )
        .agg(count("value").alias("filled"))
        .withColumn(
            "filled", when(row_number().over(completeness_window) == 1, col("filled"))
        ),
        files=count_if(is_first_column),
        rows=F.sum(when(is_first_column, col("data_rows"))),
    )
    file_count = count_distinct("file_path")
    non_null_count = F.sum("filled")
    return column_stats.groupBy(lower("spelling").alias("column_name")).agg(
        file_count.alias("files_with"),
        (lit(totals["files"]) - file_count).alias("files_without"),
        count_distinct("spelling").alias("spellings"),
        count_distinct("column_no").alias("positions"),
        non_null_count.alias("filled"),
        (lit(totals["rows"]) - non_null_count).alias("missing"),
    )


def _explode_cells(files: DataFrame) -> DataFrame:
    """Explode readable files into one row per cell. A file with no data rows yields null values."""
    file_columns = ["file_path", "data_rows"]
    records = read_fields(
        files.filter(is_readable()), [*file_columns, "header"], keep_empty=True
    )
    cells = records.select(
        *file_columns, "fields", posexplode("header").alias("column_no", "column_name")
    )
    return cells.withColumn("value", normalize_nulls(get("fields", "column_no"))).drop(
        "fields"
    )


def _lowercase_column_names() -> Column:
    return transform(
        F.filter("header", lambda name: name.isNotNull()), lambda name: lower(name)
    )
