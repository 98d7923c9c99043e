"""Helpers for running NumPy code over a DataFrame in size-limited Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 3 << 20

# Cap the batch size: the JVM and Python hold several off-heap copies of each batch (10,000 texts by default).
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 11 << 20


def text_or_empty(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def unused_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def limit_arrow_batch_size(rows: DataFrame) -> None:
    """Cap Arrow batches sent to Python at BATCH_BYTES, unless the session already sets a limit."""
    if rows.sparkSession.conf.get(BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def chunks(rows: pa.Array | pa.RecordBatch, max_bytes: int = CHUNK_BYTES) -> Iterator:
    """Yield consecutive, non-empty slices of at most `max_bytes`. An oversized row is yielded as its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from chunks(rows[: len(rows) // 2], max_bytes)
        yield from chunks(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def with_arrow_columns(
    rows: DataFrame,
    input_cols: Sequence[Column],
    func: Callable,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `func` takes one Arrow array per input column and returns one per output column. Only the inputs are sent to Python.
    """
    spark_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(batch, chunk_bytes):
                columns = func(*chunk.flatten())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    limit_arrow_batch_size(rows)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it in filters on its result.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    input_struct = F.struct(
        *[column.alias(f"input{index}") for index, column in enumerate(input_cols)]
    )
    result_col = unused_name(rows, "computed")
    result_df = rows.withColumn(result_col, udf(input_struct))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_groups(
    rows: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to each group as a single record batch. It must return one array per column in `schema`.

    Grouping keys must be non-null integers, and the caller must limit the group size. Unlike `applyInArrow`, this
    transfers many small groups to and from Python in one batch.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = pa.schema(list(to_arrow_type(spark_schema)))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for group in _iter_consecutive_groups(batches, keys):
            results.append(pa.record_batch(list(func(group)), schema=arrow_schema))
            buffered_bytes += results[-1].nbytes + 1024
            if buffered_bytes > CHUNK_BYTES:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)
        release_memory()

    limit_arrow_batch_size(rows)
    return (
        rows.repartition(get_shuffle_partitions(rows), *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_batches, spark_schema)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    group_slices, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = [
            0,
            *(np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if group_slices and key_values[start].tolist() != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch[start:end])
            current_key = key_values[start].tolist()
    if group_slices:
        yield pa.concat_batches(group_slices)
