"""NumPy computations that run on Arrow batches in executor tasks."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENT_COLUMNS = ["records", "x_mean", "y_mean", "x_squares", "y_squares", "products"]


def _group_by_null_pattern(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group rows by null pattern and yield each group's finite column indices and values."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    finite_mask = np.isfinite(values)
    order = np.lexsort(finite_mask)
    boundaries = np.flatnonzero(np.diff(finite_mask[:, order]).any(axis=0)) + 1
    for row_indices in np.split(order, boundaries):
        col_indices = np.flatnonzero(finite_mask[:, row_indices[0]])
        yield col_indices, values[col_indices[:, None], row_indices]


def partial_moments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row of centred moments per ``pair`` of columns."""
    # Entry [i, j] describes column i over the rows where both i and j are finite.
    count, mean, squares, products = np.zeros((4, width, width))
    for batch in batches:
        for col_indices, block in _group_by_null_pattern(batch):
            # Subtract the block's first record so that a constant column becomes exactly zero.
            shifted = block - block[:, :1]
            shifted_mean = shifted.mean(axis=1, keepdims=True)
            shifted -= shifted_mean
            gram = shifted @ shifted.T
            size = block.shape[1]
            pairs = (col_indices[:, None], col_indices)

            weight = size / (count[pairs] + size)
            delta = block[:, :1] + shifted_mean - mean[pairs]
            weighted_delta = count[pairs] * weight * delta
            squares[pairs] += gram.diagonal()[:, None] + weighted_delta * delta
            products[pairs] += gram + weighted_delta * delta.T
            mean[pairs] += weight * delta
            count[pairs] += size
    pair_indices = np.flatnonzero(np.triu(count))
    matrices = [count, mean, mean.T, squares, squares.T, products]
    moments = [matrix.ravel()[pair_indices] for matrix in matrices]
    yield pa.record_batch([pair_indices, *moments], ["pair", *MOMENT_COLUMNS])
