"""Executor-side NumPy routines for gradient-boosted trees, operating on blocks of binned rows."""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Blocks are large enough to amortise NumPy call overhead but small enough to fit in the CPU cache.
BATCHES_PER_BLOCK = 6

# Adjacent columns share a joint histogram as long as they have at most this many bin combinations.
JOINT_CELLS = 2048

# Each node in a joint histogram uses one bit of a uint8 bitmask.
MAX_JOINT_NODES = 8

BLOCK_SCHEMA = "codes binary, targets binary"

# Bin codes of shape (columns, rows), and the residual of each row.
Block = tuple[np.ndarray, np.ndarray]
# Bin codes shared by several models, and their residuals keyed by model ID.
SharedBlock = tuple[np.ndarray, dict[int, np.ndarray]]
# Column index, bin code, and whether lower bins also match (true for continuous features).
Split = tuple[int, int, bool]
# The path from the root to a node: each split, and whether the node's rows match it.
Node = tuple[tuple[Split, bool], ...]
# A leaf value, or a (split, unmatched subtree, matched subtree) tuple.
Tree = float | tuple


def to_bin_codes(
    table: pa.Table, edges: Sequence[np.ndarray], sizes: Sequence[int]
) -> np.ndarray:
    """Bin the leading columns: continuous features by ``edges``, then categorical codes as is."""
    codes = np.empty((len(sizes), len(table)), np.min_scalar_type(max(sizes)))
    for i in range(len(sizes)):
        values = table.column(i).to_numpy(zero_copy_only=False)
        codes[i] = np.searchsorted(edges[i], values) if i < len(edges) else values
    return codes


def pack_blocks(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray], sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Bin and pack (features, target) rows into one ``BLOCK_SCHEMA`` row per block."""
    batches = iter(batches)
    while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
        table = pa.Table.from_batches(block_batches)
        block = to_bin_codes(table, edges, sizes), table.columns[-1].to_numpy()
        yield pa.record_batch(
            [[array.tobytes()] for array in block], ["codes", "targets"]
        )


def unpack_block(row: tuple[bytes, bytes], sizes: Sequence[int]) -> Block:
    """Deserialise a row produced by ``pack_blocks`` into a block."""
    codes = np.frombuffer(row[0], np.min_scalar_type(max(sizes)))
    return codes.reshape(len(sizes), -1), np.frombuffer(row[1])


def _split_mask(codes: np.ndarray, split: Split) -> np.ndarray:
    column, code, is_continuous = split
    return codes[column] <= code if is_continuous else codes[column] == code


def _node_mask(codes: np.ndarray, node: Node) -> np.ndarray:
    masks = (
        _split_mask(codes, split) if is_match else ~_split_mask(codes, split)
        for split, is_match in node
    )
    return reduce(np.logical_and, masks)


def _leaf_indices(
    codes: np.ndarray, tree: Tree, leaf_values: list[float]
) -> np.ndarray:
    """Append the tree's leaves to ``leaf_values`` and return each row's index into that list."""
    if not isinstance(tree, tuple):
        leaf_values.append(tree)
        return np.min_scalar_type(len(leaf_values)).type(len(leaf_values) - 1)
    unmatched, matched = (
        _leaf_indices(codes, subtree, leaf_values) for subtree in tree[1:]
    )
    mask = _split_mask(codes, tree[0]).view(np.uint8)
    # Byte arithmetic is much faster than ``np.where``. Matched leaves always have higher indices.
    if unmatched.ndim or matched.ndim:
        return np.maximum(unmatched, mask * matched)
    return unmatched + mask


def predict_tree(codes: np.ndarray, tree: Tree) -> np.ndarray:
    """Return the tree's prediction for each row."""
    indices = _leaf_indices(codes, tree, leaf_values := [])
    # All indices are in bounds, and "wrap" is twice as fast as the bounds-checking default.
    return np.broadcast_to(
        np.array(leaf_values).take(indices, mode="wrap"), codes.shape[1:]
    )


def update_residuals(block: Block, trees: Iterable[Tree]) -> Block:
    """Return the block with the trees' predictions subtracted from its residuals."""
    codes, residuals = block
    for tree in trees:
        residuals = residuals - predict_tree(codes, tree)
    return codes, residuals


def share_block(block: Block, models: int) -> SharedBlock:
    """Return a shared block with each model's residuals initialised to the targets."""
    return block[0], dict.fromkeys(range(models), block[1])


def subtract_own_trees(
    block: SharedBlock, trees: Mapping[int, Sequence[Tree]]
) -> SharedBlock:
    """Subtract each model's predictions from its residuals, dropping models not in ``trees``."""
    codes, residuals = block
    return codes, {
        model_id: update_residuals((codes, residuals[model_id]), trees[model_id])[1]
        for model_id in trees
    }


def squared_errors(block: Block, trees: Iterable[Tree]) -> np.ndarray:
    """Return the block's row count followed by the sum of squared errors after each tree."""
    sums = [len(block[1])]
    for tree in trees:
        block = update_residuals(block, [tree])
        sums.append(np.square(block[1]).sum())
    return np.array(sums)


def _column_groups(sizes: Sequence[int]) -> list[slice]:
    starts = [0]
    for i in range(1, len(sizes)):
        if math.prod(sizes[starts[-1] : i + 1]) > JOINT_CELLS:
            starts.append(i)
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


class _HistogramAccumulator:
    """Accumulates per-node histograms of the residuals that remain after applying ``trees``.

    Each row is counted once, keyed by a bitmask of the nodes it belongs to, however many there are.
    The real part holds row counts and the imaginary part residual sums, so one add updates both.
    """

    def __init__(
        self, nodes: Sequence[Node], trees: Sequence[Tree], sizes: Sequence[int]
    ):
        self.nodes = nodes
        self.trees = trees
        self.sizes = sizes
        self.bits = {node: 1 << i for i, node in enumerate(filter(None, nodes))}
        self.combinations = np.arange(1 << len(self.bits))
        self.tables = [
            (group, np.zeros(len(self.combinations) * math.prod(sizes[group]), complex))
            for group in _column_groups(sizes)
        ]
        # Reuse this buffer across blocks, since allocation costs more than the aggregation itself.
        self.amounts = np.ones(0, complex)

    def add(self, codes: np.ndarray, residuals: np.ndarray) -> None:
        bitmasks = np.zeros(len(residuals), np.uint8)
        for node, bit in self.bits.items():
            bitmasks += _node_mask(codes, node).view(np.uint8) * bit
        if () not in self.nodes:
            row_indices = np.flatnonzero(bitmasks > 0)
            arrays = (codes, residuals, bitmasks)
            codes, residuals, bitmasks = (
                array.take(row_indices, axis=-1, mode="wrap") for array in arrays
            )
        if len(self.amounts) < len(bitmasks):
            self.amounts = np.ones(len(bitmasks), complex)
        row_stats = self.amounts[: len(bitmasks)]
        row_stats.imag = update_residuals((codes, residuals), self.trees)[1]
        for group, joint_histogram in self.tables:
            cell_indices = bitmasks.astype(
                np.promote_types(
                    codes.dtype, np.min_scalar_type(len(joint_histogram) - 1)
                )
            )
            for column, size in zip(codes[group], self.sizes[group]):
                cell_indices *= size
                cell_indices += column
            np.add.at(joint_histogram, cell_indices, row_stats)

    def histograms(self) -> Iterator[np.ndarray]:
        marginals = []
        for group, joint_histogram in self.tables:
            for i in range(group.start, group.stop):
                leading_size = math.prod(self.sizes[group.start : i])
                shape = len(self.combinations), leading_size, self.sizes[i], -1
                marginals.append(joint_histogram.reshape(shape).sum(axis=(1, 3)))
        stats_by_bitmask = np.hstack(marginals)
        for node in self.nodes:
            node_stats = (
                stats_by_bitmask[self.combinations & self.bits[node] > 0]
                if node
                else stats_by_bitmask
            )
            yield np.array([node_stats.real.sum(axis=0), node_stats.imag.sum(axis=0)])


def node_histograms(
    blocks: Iterable[SharedBlock],
    nodes: Mapping[int, Sequence[Node]],
    trees: Mapping[int, Sequence[Tree]],
    sizes: Sequence[int],
    most_cells: int,
) -> Iterator[np.ndarray]:
    """Aggregate a task's blocks into per-bin row counts and residual sums for each node.

    Each model has its own ``nodes``, and pending ``trees`` not yet subtracted from its residuals.
    A model's nodes share a joint histogram as long as their combinations fit in ``most_cells``.
    """
    max_group_cells = max(math.prod(sizes[group]) for group in _column_groups(sizes))
    nodes_per_accumulator = min(
        int(math.log2(max(most_cells / max_group_cells, 2))), MAX_JOINT_NODES
    )
    accumulators = [
        (
            model_id,
            _HistogramAccumulator(
                model_nodes[start : start + nodes_per_accumulator],
                trees[model_id],
                sizes,
            ),
        )
        for model_id, model_nodes in nodes.items()
        for start in range(0, len(model_nodes), nodes_per_accumulator)
    ]
    for codes, residuals in blocks:
        for model_id, accumulator in accumulators:
            accumulator.add(codes, residuals[model_id])
    yield np.array(
        [
            histogram
            for _, accumulator in accumulators
            for histogram in accumulator.histograms()
        ]
    )
