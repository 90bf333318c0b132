"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, max_by, struct
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote a column name so it can be selected even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating expensive expressions such as parsers only once per row.

    Catalyst inlines a projected expression into every filter that references it, so a parser would run
    several times per row. A generator blocks this predicate pushdown, and a single-element generator
    adds negligible overhead.
    """
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    input_cols = rows.columns
    passthrough_cols = [
        quote_identifier(name) for name in input_cols if name not in columns
    ]
    return rows.select(
        *(["*"] if len(passthrough_cols) == len(input_cols) else passthrough_cols),
        inline(array(computed)),
    )


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], version_cols: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Nulls sort lowest.

    Unlike a window function, an aggregation reduces frequently updated keys before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key_cols]
    latest_record = max_by(struct(*value_cols), struct(*version_cols)).alias("winner")
    return rows.groupBy(*key_cols).agg(latest_record).select(*key_cols, "winner.*")


def require_columns(rows: DataFrame, required_cols: Iterable[str]) -> None:
    """Fail fast with ``ValueError`` if a required column is missing."""
    missing_cols = sorted(set(required_cols) - set(rows.columns))
    if missing_cols:
        raise ValueError(f"input lacks the columns {missing_cols}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema).fields
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source tables from existing file index statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        int(str(table.stats().sizeInBytes()))
        for table in tables
        if table.nodeName() == "LogicalRelation"
    )
