"""Executor-side NumPy routines for random forests, operating on binned rows and bootstrap draws."""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tilth.functions.bins import BLOCK_SCHEMA, to_bin_codes, unpack_block

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_SCHEMA = f"block bigint, {BLOCK_SCHEMA}"
DRAWS_SCHEMA = "block bigint, draws binary"

# Each (row, tree) pair has a slot, in row-major order. A draw is encoded as a marker: the low byte
# of its slot index. This is lossless in practice, as P(255 consecutive unsampled slots) is ~1e-111.
NUM_MARKERS = 256
MARKERS_PER_STEP = 1 << 16

# ``monotonically_increasing_id`` puts the row index in the low 33 bits and the partition ID above.
_PARTITION_BIT = 33

# A contiguous range of nodes in one tree: (tree ID, start, stop).
NodeRun = tuple[int, int, int]


class FlatTree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node, with the root at index 0.

    Rows whose bin in ``column`` is within ``[low, low + span]`` go to node ``child + 1``, and
    all others go to ``child``. A leaf is its own child and matches no bin.
    """

    levels: int
    column: np.ndarray
    low: np.ndarray
    span: np.ndarray
    child: np.ndarray
    value: np.ndarray


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``block``, yielding each ID with batches of the other columns."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            block_ids = batch["block"].to_numpy()
            payload = batch.drop_columns("block")
            boundaries = np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield int(block_ids[start]), payload[start:stop]

    for block_id, group in groupby(split_batches(), lambda item: item[0]):
        yield block_id, (batch for _, batch in group)


def pack_rows(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray], sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Bin and pack (block ID, features, target) rows into one ``ROWS_SCHEMA`` row per block."""
    for block_id, block_batches in _group_by_block(batches):
        table = pa.Table.from_batches(block_batches)
        codes = to_bin_codes(table, edges, sizes)
        targets = table.columns[-1].to_numpy()
        packed = [[block_id], [codes.tobytes()], [targets.tobytes()]]
        yield pa.record_batch(packed, ["block", "codes", "targets"])


def _decode_sampled_slots(
    marks: Iterator[int], slots_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Decode the ``block`` and ``slot`` of each draw from the deltas between markers."""
    last_index = 0
    while chunk := bytes(islice(marks, MARKERS_PER_STEP)):
        deltas = np.diff(
            np.frombuffer(chunk, np.uint8), prepend=np.uint8(last_index % NUM_MARKERS)
        )
        slot_indices = last_index + deltas.cumsum(dtype=np.int64)
        last_index = int(slot_indices[-1])
        blocks = slot_indices // slots_per_block
        yield pa.record_batch(
            [blocks, slot_indices - blocks * slots_per_block], ["block", "slot"]
        )


def pack_draws(
    partition: int, marks: Iterable[int], shape: tuple[int, int]
) -> Iterator[tuple[int, bytes]]:
    """Count a partition's draws into one compressed matrix of ``shape`` (trees, rows) per block."""
    num_trees, rows_per_block = shape
    for block_index, block_batches in _group_by_block(
        _decode_sampled_slots(iter(marks), rows_per_block * num_trees)
    ):
        counts = np.zeros(rows_per_block * num_trees, np.uint8)
        for batch in block_batches:
            np.add.at(counts, batch["slot"].to_numpy(), np.uint8(1))
        packed = pa.compress(
            counts.reshape(rows_per_block, num_trees).T.tobytes(), "zstd", asbytes=True
        )
        yield (partition << _PARTITION_BIT) // rows_per_block + block_index, packed


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # All indices are in bounds, and "wrap" is twice as fast as the bounds-checking default.
    return values.take(indices, mode="wrap")


def _find_leaf_nodes(
    codes: np.ndarray, row_indices: np.ndarray, tree: FlatTree
) -> np.ndarray:
    """Return the leaf node index for each selected row of a block."""
    flat_codes = codes.ravel()
    column_offsets = tree.column * codes.shape[1]
    nodes = np.zeros(1, np.intp)
    for _ in range(tree.levels):
        # Codes are unsigned, so those below ``low`` underflow to values greater than the span.
        relative_codes = _take(
            flat_codes, _take(column_offsets, nodes) + row_indices
        ) - _take(tree.low, nodes)
        nodes = _take(tree.child, nodes) + (relative_codes <= _take(tree.span, nodes))
    return nodes if tree.levels else np.zeros_like(row_indices)


def predict_forest(codes: np.ndarray, trees: Sequence[FlatTree]) -> np.ndarray:
    """Return the mean prediction across all trees for each row."""
    row_indices = np.arange(codes.shape[1])
    return sum(
        _take(tree.value, _find_leaf_nodes(codes, row_indices, tree)) for tree in trees
    ) / len(trees)


def drawn_histograms(
    blocks: Iterable[tuple[bytes, bytes, bytes]],
    trees: Mapping[int, FlatTree],
    runs: Sequence[NodeRun],
    sizes: Sequence[int],
    shape: tuple[int, int],
) -> Iterator[tuple[NodeRun, np.ndarray]]:
    """Aggregate a task's sampled rows into one (nodes, bins) histogram per node range.

    The real part holds draw counts and the imaginary part target sums, so one add updates both.
    """
    total_bins = sum(sizes)
    offsets = np.cumsum([0, *sizes])
    histograms = [
        np.zeros((stop - start) * total_bins, complex) for _, start, stop in runs
    ]
    for block in blocks:
        codes, targets = unpack_block(block, sizes)
        counts_buffer = pa.decompress(block[2], shape[0] * shape[1], "zstd")
        draw_counts = np.frombuffer(counts_buffer, np.uint8).reshape(shape)[
            :, : len(targets)
        ]
        row_stats = 1 + 1j * targets
        for (tree_id, start, stop), histogram in zip(runs, histograms):
            row_indices = np.flatnonzero(draw_counts[tree_id] > 0)
            nodes = _find_leaf_nodes(codes, row_indices, trees[tree_id])
            if not (in_range := (nodes >= start) & (nodes < stop)).all():
                row_indices = row_indices[in_range]
                nodes = nodes[in_range]
            node_offsets = (nodes - start) * total_bins
            weighted_stats = _take(row_stats, row_indices) * _take(
                draw_counts[tree_id], row_indices
            )
            for offset, column in zip(offsets, codes):
                np.add.at(
                    histogram[offset:],
                    node_offsets + _take(column, row_indices),
                    weighted_stats,
                )
    return zip(runs, (histogram.reshape(-1, total_bins) for histogram in histograms))


def best_splits(
    histograms: np.ndarray,
    sizes: Sequence[int],
    measures: int,
    allowed: np.ndarray,
    tie: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split (-1 if none) and target means (overall, unmatched, matched)."""
    column_histograms = np.split(histograms, np.cumsum(sizes)[:-1], axis=1)
    matched = np.hstack(
        [bins.cumsum(axis=1) for bins in column_histograms[:measures]]
        + column_histograms[measures:]
    )
    total = np.broadcast_to(
        column_histograms[0].sum(axis=1, keepdims=True), matched.shape
    )
    unmatched = total - matched
    means = np.array(
        [
            stats.imag / np.maximum(stats.real, 1)
            for stats in (total, unmatched, matched)
        ]
    )
    gains = (
        np.abs(means[1] - means[2]) * np.sqrt(unmatched.real * matched.real) * allowed
    )
    max_gains = gains.max(axis=1)
    best_indices = np.argmax(gains >= max_gains[:, None] * (1 - tie), axis=1)
    return (
        np.where(max_gains > 0, best_indices, -1),
        means[:, np.arange(len(best_indices)), best_indices].T,
    )
