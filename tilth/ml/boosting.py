"""Distributed histogram-based gradient boosting with squared error loss.

MLlib's booster caches several objects per row and scans every one-hot feature at every level of
every tree. Here executors cache only each row's bin codes and one residual per model. A single
aggregation covers one tree level of every model, and splits are chosen from the row count and
residual sum per node and bin.
"""

from collections.abc import Generator, Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from tilth.functions.bins import (
    Node,
    Split,
    Tree,
    node_histograms,
    share_block,
    squared_errors,
    subtract_own_trees,
    to_bin_codes,
    predict_tree,
    unpack_block,
)
from tilth.ml.binning import TIE_TOLERANCE, Binning

# Re-cache residuals after about this many tree levels. Until then each pass applies pending trees.
LEVELS_PER_CACHE = 20

# After this many chained caches, rebuild the next one from the stored blocks.
# This keeps the lineage short without checkpointing.
MAX_CHAINED_CACHES = 10

# Above this total size, a pass merges its histograms on the executors before collecting them.
MAX_FETCHED_BYTES = 32 << 20

# The pass for a tree's root also prefetches child histograms for this many likely root splits.
LIKELY_SPLITS = 6

# Maximum size of a table shared between nodes. Sharing saves no time once the table has more cells
# than the task has rows.
MAX_TABLE_CELLS = 1 << 17

# Row count and residual sum per bin, keyed by node.
Histograms = dict[Node, np.ndarray]


class BoostingParams(NamedTuple):
    """Hyperparameters for one model. ``rates`` holds one learning rate per tree."""

    rates: Sequence[float]
    depth: int
    min_leaf_rows: int


@dataclass(frozen=True)
class Ensemble:
    """An additive ensemble of trees over binned features."""

    binning: Binning
    trees: Sequence[Tree]

    @property
    def numFeatures(self) -> int:
        """The number of numeric and one-hot features. Named to match MLlib's ensembles."""
        num_numeric = len(self.binning.edges)
        return num_numeric + sum(size - 1 for size in self.binning.sizes[num_numeric:])


@dataclass(frozen=True)
class BoostedModel:
    """A gradient-boosted model. Any prefix of its trees is also a valid model."""

    ensemble: Ensemble

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add a prediction column to complete, encoded rows."""
        binning = self.ensemble.binning
        trees = self.ensemble.trees
        edges, sizes = binning.edges, binning.sizes

        @arrow_udf("double")
        def predict_batch(inputs: pa.Array) -> pa.Array:
            codes = to_bin_codes(pa.Table.from_struct_array(inputs), edges, sizes)
            return pa.array(sum(predict_tree(codes, tree) for tree in trees))

        return rows.withColumn(output, predict_batch(struct(*binning.inputs())))

    def errors_by_round(self, rows: DataFrame, target: str) -> list[float]:
        """Compute the mean squared error after each tree in one pass over encoded rows."""
        binning = self.ensemble.binning
        trees = self.ensemble.trees
        blocks = _unpack_blocks(binning.blocks(rows, target), binning)
        partial_sums = blocks.map(partial(squared_errors, trees=trees))
        totals = partial_sums.fold(np.zeros(len(trees) + 1), np.add)
        return (totals[1:] / totals[0]).tolist()


def _unpack_blocks(blocks: DataFrame, binning: Binning) -> RDD:
    return blocks.rdd.map(partial(unpack_block, sizes=binning.sizes))


class _Residuals:
    """Cached per-model residuals of the stored blocks, given the ``trees`` fitted so far.

    The blocks are held as an RDD to avoid query planning overhead on each of the many passes.
    """

    def __init__(self, blocks: DataFrame, binning: Binning, depths: Sequence[int]):
        self.binning, self.depths = binning, depths
        self.trees: list[list[Tree]] = [[] for _ in depths]
        self._targets = _unpack_blocks(blocks, binning).map(
            partial(share_block, models=len(depths))
        )
        self._tasks = self._targets.getNumPartitions()
        self._caches: list[RDD] = []
        self._chained = 0
        self._cache(range(len(depths)))

    def _cache(self, models: Iterable[int]) -> None:
        blocks, trees = self._targets, self.trees
        if self._chained:
            blocks, trees = self._caches[-1], self._newer
        pending_trees = {model: tuple(trees[model]) for model in models}
        residuals = blocks.map(partial(subtract_own_trees, trees=pending_trees))
        self._caches.append(residuals.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._chained = (self._chained + 1) % MAX_CHAINED_CACHES
        self._newer: dict[int, list[Tree]] = {model: [] for model in pending_trees}

    def subtract(self, model: int, tree: Tree) -> None:
        self.trees[model].append(tree)
        self._newer[model].append(tree)

    def histograms(self, nodes: Mapping[int, Sequence[Node]]) -> dict[int, Histograms]:
        """Compute the requested node histograms for all active models in one pass."""
        if any(
            len(self._newer[model]) * self.depths[model] >= LEVELS_PER_CACHE
            for model in nodes
        ):
            self._cache(nodes)
        pending_trees = {model: tuple(self._newer[model]) for model in nodes}
        max_cells = min(self.binning.scaler.rows // self._tasks, MAX_TABLE_CELLS)
        build_histograms = partial(
            node_histograms, sizes=self.binning.sizes, most_cells=max_cells
        )
        partial_sums = self._caches[-1].mapPartitions(
            partial(build_histograms, nodes=nodes, trees=pending_trees)
        )
        result_bytes = (
            16 * sum(map(len, nodes.values())) * len(self.binning.splits) * self._tasks
        )
        merged = (
            sum(partial_sums.collect())
            if result_bytes <= MAX_FETCHED_BYTES
            else partial_sums.treeReduce(np.add)
        )
        while len(self._caches) > 1:
            self._caches.pop(0).unpersist()
        histogram_iter = iter(merged)
        return {
            model: {node: next(histogram_iter) for node in model_nodes}
            for model, model_nodes in nodes.items()
        }

    def close(self) -> None:
        for cache in self._caches:
            cache.unpersist()


def _compute_split_gains(
    binning: Binning, histogram: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return a gain per split, monotonic in squared error reduction; 0 if a child is too small."""
    counts, sums = matched = binning.matched(histogram)
    other_counts, other_sums = binning.total(histogram)[:, None] - matched
    mean_diff = np.abs(
        sums / np.maximum(counts, 1) - other_sums / np.maximum(other_counts, 1)
    )
    is_allowed = np.minimum(counts, other_counts) >= min_leaf_rows
    return np.where(is_allowed, mean_diff * np.sqrt(counts * other_counts), 0)


def _split_node(
    binning: Binning, node: Node, histogram: np.ndarray, split_idx: int
) -> dict:
    """Map both children of a split to their row count and residual sum, smaller child first."""
    matched = binning.matched(histogram)[:, split_idx]
    side_totals = {True: matched, False: binning.total(histogram) - matched}
    sides_by_size = sorted(side_totals, key=lambda side: side_totals[side][0])
    return {
        (*node, (binning.splits[split_idx], side)): side_totals[side]
        for side in sides_by_size
    }


def _select_prefetch_nodes(
    binning: Binning, root: np.ndarray, min_leaf_rows: int
) -> list[Node]:
    """Return the smaller child of each of the root's highest-gain splits.

    Residuals change little between trees, so the next root usually picks one of these splits and
    its second level needs no extra pass. On a miss, the histogram is computed as usual.
    """
    gains = _compute_split_gains(binning, root, min_leaf_rows)
    top_splits = np.argsort(-gains, kind="stable")[:LIKELY_SPLITS]
    return [
        next(iter(_split_node(binning, (), root, i)))
        for i in top_splits
        if gains[i] > 0
    ]


def _grow_tree(
    binning: Binning,
    histograms: Histograms,
    depth: int,
    min_leaf_rows: int,
    learning_rate: float,
) -> Generator[list[Node], Histograms, Tree]:
    """Grow one tree level by level from ``histograms``, which must include the root's.

    Yields the nodes whose histograms are missing at each level and receives them via ``send``.
    """
    level = [()]
    splits: dict[Node, Split] = {}
    totals = {(): binning.total(histograms[()])}
    for remaining_levels in reversed(range(depth)):
        branches = []
        for node in level:
            gains = _compute_split_gains(binning, histograms[node], min_leaf_rows)
            if gains.max() > 0:
                best_idx = np.argmax(gains >= gains.max() * (1 - TIE_TOLERANCE))
                children = _split_node(binning, node, histograms[node], best_idx)
                splits[node] = binning.splits[best_idx]
                totals |= children
                branches.append((node, *children))
        if remaining_levels:
            # Histogram subtraction: aggregate the smaller child, derive the larger from the parent.
            if missing_nodes := [
                small for _, small, _ in branches if small not in histograms
            ]:
                histograms |= yield missing_nodes
            histograms |= {
                large: histograms[node] - histograms[small]
                for node, small, large in branches
            }
            level = [child for _, *children in branches for child in children]

    def build_subtree(node: Node) -> Tree:
        if split := splits.get(node):
            return (
                split,
                build_subtree((*node, (split, False))),
                build_subtree((*node, (split, True))),
            )
        row_count, residual_sum = totals[node]
        return float(learning_rate * residual_sum / row_count)

    return build_subtree(())


def _grow_model(
    residuals: _Residuals, model: int, params: BoostingParams
) -> Generator[list[Node], Histograms | None, None]:
    """Fit each tree on the residuals of the previous ones. Yield an empty list when done."""
    binning, (learning_rates, depth, min_leaf_rows), prefetch_nodes = (
        residuals.binning,
        params,
        [],
    )
    for learning_rate in learning_rates:
        histograms = yield [(), *prefetch_nodes]
        tree = yield from _grow_tree(
            binning, histograms, depth, min_leaf_rows, learning_rate
        )
        residuals.subtract(model, tree)
        if depth > 1:
            prefetch_nodes = _select_prefetch_nodes(
                binning, histograms[()], min_leaf_rows
            )
    yield []


def fit_boosted_ensembles(
    blocks: DataFrame, binning: Binning, param_sets: Sequence[BoostingParams]
) -> list[BoostedModel]:
    """Fit models together on all stored rows, in only as many passes as the longest fit needs."""
    with closing(
        _Residuals(blocks, binning, [params.depth for params in param_sets])
    ) as residuals:
        trainers = [
            _grow_model(residuals, *indexed_params)
            for indexed_params in enumerate(param_sets)
        ]
        histograms = dict.fromkeys(range(len(param_sets)))
        while requested_nodes := {
            i: nodes for i in histograms if (nodes := trainers[i].send(histograms[i]))
        }:
            histograms = residuals.histograms(requested_nodes)
        return [BoostedModel(Ensemble(binning, trees)) for trees in residuals.trees]
