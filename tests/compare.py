"""Order-insensitive row comparisons, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spokeflow.sources.tables import TABLE_SCHEMAS, table_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(query)
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows_equal(actual_df, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so the order is robust to rounding error."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats, repr(row)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
