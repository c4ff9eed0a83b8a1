"""Apply Python functions to Arrow batches in small slices to bound worker memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SLICE_BYTES = 1 << 19

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def slice_batches(
    batches: Iterable[Rows], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[Rows]:
    """Split batches until each slice is at most ``max_bytes`` in size or has a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from slice_batches([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif len(batch):
            yield batch


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values, using NumPy arrays for integer lists."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        values = column.values.to_numpy(zero_copy_only=False)
        offsets = column.offsets.to_pylist()
        return [values[start:end] for start, end in zip(offsets, offsets[1:])]
    return column.to_pylist()


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice to produce columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, in order, to produce rows matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, bytes_since_flush = [], 0

        def iter_records() -> Iterator[tuple]:
            nonlocal bytes_since_flush
            for batch in slice_batches(batches):
                yield from zip(*map(_to_python_values, batch.columns))
                bytes_since_flush += batch.nbytes

        for result in func(iter_records()):
            results.append(result)
            if bytes_since_flush >= MAX_SLICE_BYTES:
                yield pa.record_batch(list(zip(*results)), schema=arrow_schema)
                results, bytes_since_flush = [], 0
        if results:
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
