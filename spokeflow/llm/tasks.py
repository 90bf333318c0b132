"""Helpers for running NumPy and Arrow code on DataFrame partitions in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from spokeflow.llm.arrays import bounded_slices, pack_arrays, unpack

Batches = Iterator[pa.RecordBatch]

TEXT_CHUNK_BYTES = 1 << 20
_SUM_SLICE_LENGTH = 1 << 17


def text_bytes(text: str = "text") -> Column:
    """Cast a text column to its raw bytes, whether or not they are valid UTF-8. Null becomes empty."""
    return coalesce(col(text).cast("binary"), lit(b"")).alias("text")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield row slices and their whole texts from a :func:`text_bytes` column, about ``chunk_bytes`` at a time."""
    for rows in bounded_slices(pc.binary_length(texts).to_numpy() + 1, chunk_bytes):
        yield rows, texts[rows].to_numpy(zero_copy_only=False).tolist()


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    text: str,
    result_type: DataType | str,
    chunk_bytes: int = TEXT_CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return arrow_udf(process_batch, result_type)(text_bytes(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts that map column names to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_blocks(
    blocks: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but for large packed rows: call ``func`` per row with columns as keyword arguments."""

    def process_partition(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(**batch.slice(row_index, 1).to_pylist()[0])

    return map_batches(blocks, process_partition, schema)


def sum_vectors(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    length: int,
    dtype: type,
) -> np.ndarray:
    """Aggregate all batches into a vector of fixed ``length``, using ``accumulate`` to add each one in place.

    Each task sums its own batches. Slices of the partial sums are merged in a shuffle, so the driver collects one vector.
    """

    def sum_partition(batches: Batches) -> Iterator[dict]:
        total = np.zeros(length, dtype)
        for batch in batches:
            accumulate(total, batch)
        for start in range(0, length, _SUM_SLICE_LENGTH):
            if (part := total[start : start + _SUM_SLICE_LENGTH]).any():
                yield {"start": [start], "part": [pack_arrays(part)]}

    def sum_slices(batches: Batches) -> Iterator[dict]:
        totals = {}
        for batch in batches:
            for start, part in zip(batch["start"].to_pylist(), batch["part"]):
                totals[start] = totals.get(start, 0) + unpack(part.as_py())[0]
        yield {
            "start": list(totals),
            "part": [pack_arrays(total) for total in totals.values()],
        }

    schema = "start INT, part BINARY"
    vector = np.zeros(length, dtype)
    slices = map_batches(df, sum_partition, schema).repartition("start")
    for start, part in map_batches(slices, sum_slices, schema).collect():
        vector[start : start + _SUM_SLICE_LENGTH] = unpack(part)[0]
    return vector
