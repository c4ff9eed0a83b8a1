"""Distributed histogram-based random forest regression for large training sets.

MLlib's forest caches several arrays per row and scans every one-hot feature for every tree, even
for out-of-bag rows. Here a row is stored as bin codes and bootstrap counts, and is counted once per
column in the trees that sampled it. Each level of the forest is one aggregation by node, and only
the selected splits are collected to the driver.

Bootstrap samples, bin edges and candidate splits match MLlib's, so the trees do too. Only
tie-breaking differs: the first feature wins here, whereas rounding error decides in MLlib.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callJavaFunc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct

from tilth.functions.bagging import (
    DRAWS_SCHEMA,
    NUM_MARKERS,
    ROWS_SCHEMA,
    FlatTree,
    NodeRun,
    best_splits,
    drawn_histograms,
    predict_forest,
    pack_draws,
    pack_rows,
)
from tilth.functions.bins import to_bin_codes
from tilth.ml.binning import TIE_TOLERANCE, Binning
from tilth.operators.sampling import SEED
from tilth.workspace import pin

# A power of two, so that each partition's ``monotonically_increasing_id`` starts a new block.
BLOCK_ROWS = 1 << 15

# Per-task memory limit for histograms. A level that exceeds it is split into several passes.
MAX_PASS_BYTES = 64 << 20

# Each task shuffles all histograms of its pass, so use one task per core up to this many rows each.
MAX_TASK_ROWS = 5_000_000


@dataclass(frozen=True)
class ForestModel:
    """A forest over binned features that predicts the mean of its trees, clipped to ``limits``."""

    binning: Binning
    trees: Sequence[FlatTree]
    limits: tuple[float, float]

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add a prediction column to complete, encoded rows."""
        edges = self.binning.edges
        sizes = self.binning.sizes
        trees, limits = self.trees, self.limits

        @arrow_udf("double")
        def predict_batch(inputs: pa.Array) -> pa.Array:
            codes = to_bin_codes(pa.Table.from_struct_array(inputs), edges, sizes)
            return pa.array(predict_forest(codes, trees).clip(*limits))

        return rows.withColumn(output, predict_batch(struct(*self.binning.inputs())))


def _draw_bootstrap_counts(blocks: DataFrame, trees: int) -> DataFrame:
    """Return, per stored block, how often each row occurs in each tree's bootstrap sample."""
    spark = blocks.sparkSession
    sc = blocks.sparkSession.sparkContext
    keys_expr = f"explode(array_repeat(0, int(ceil(length(targets) / 8 * {trees} / {NUM_MARKERS}))))"
    # PySpark does not wrap this JVM sampler, and its own select different rows than MLlib.
    int_encoder = spark._jvm.org.apache.spark.sql.Encoders.INT()
    keys = getattr(blocks.selectExpr(keys_expr)._jdf, "as")(int_encoder).javaRDD()
    keyed_markers = keys.cartesian(sc._jsc.parallelize(list(range(NUM_MARKERS)), 1))
    sampled_markers = callJavaFunc(
        sc, keyed_markers.sampleByKey(True, {0: 1.0}, SEED + 1).values
    )
    packed = sampled_markers.mapPartitionsWithIndex(
        partial(pack_draws, shape=(trees, BLOCK_ROWS))
    )
    return spark.createDataFrame(packed, DRAWS_SCHEMA)


def build_bagged_blocks(
    rows: DataFrame, binning: Binning, target: str, trees: int
) -> DataFrame:
    """Store encoded rows as blocks of bin codes, targets and bootstrap counts.

    Sampling depends on row position.
    """
    block_id = expr(f"monotonically_increasing_id() div {BLOCK_ROWS} AS block")
    examples = rows.select(block_id, *binning.inputs(), col(target).cast("double"))
    pack = partial(pack_rows, edges=binning.edges, sizes=binning.sizes)
    blocks = pin(examples.mapInArrow(pack, ROWS_SCHEMA))
    bootstrap_counts = _draw_bootstrap_counts(blocks, trees)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(
        binning.scaler.rows / (num_cores * MAX_TASK_ROWS)
    )
    joined = blocks.join(bootstrap_counts.hint("merge"), "block")
    return pin(joined.select("codes", "targets", "draws").repartition(num_partitions))


class _TreeBuilder:
    """Builds a tree level by level. Nodes from index ``settled`` on have not been evaluated yet."""

    def __init__(self, binning: Binning):
        self.binning = binning
        self.no_bin = max(binning.sizes)
        self.nodes: list[tuple] = []
        self.levels = self.settled = 0
        self._add_leaf(0.0)

    def _add_leaf(self, value: float) -> None:
        self.nodes.append((0, self.no_bin, 0, len(self.nodes), value))

    def next_level(self) -> range:
        """Advance to the next level and return the indices of the nodes to evaluate."""
        level, self.settled = range(self.settled, len(self.nodes)), len(self.nodes)
        self.levels += bool(level)
        return level

    def settle(self, node: int, split: int, means: Sequence[float]) -> None:
        """Set a node's mean and, if it has a split, add its two child leaves."""
        if split < 0:
            self.nodes[node] = (*self.nodes[node][:-1], means[0])
            return
        column, code, is_numeric = self.binning.splits[split]
        min_code = 0 if is_numeric else code
        self.nodes[node] = column, min_code, code - min_code, len(self.nodes), means[0]
        for mean in means[1:]:
            self._add_leaf(mean)

    def flat(self) -> FlatTree:
        code_dtype = np.min_scalar_type(self.no_bin)
        dtypes = np.intp, code_dtype, code_dtype, np.intp, float
        return FlatTree(self.levels, *map(np.array, zip(*self.nodes), dtypes))


def _plan_passes(levels: Sequence[range], max_nodes: int) -> Iterator[list[NodeRun]]:
    """Batch the nodes of each tree's current level into passes of at most ``max_nodes``."""
    runs, capacity = [], max_nodes
    for tree_idx, level in enumerate(levels):
        while level:
            chunk, level = level[:capacity], level[capacity:]
            runs.append((tree_idx, chunk.start, chunk.stop))
            capacity -= len(chunk)
            if not capacity:
                yield runs
                runs, capacity = [], max_nodes
    if runs:
        yield runs


def grow_forest(
    blocks: DataFrame, binning: Binning, trees: int, depth: int
) -> list[FlatTree]:
    """Grow each tree on its bootstrap sample, considering all features at every split."""
    blocks_rdd, sizes = blocks.rdd, binning.sizes
    build_histograms = partial(drawn_histograms, sizes=sizes, shape=(trees, BLOCK_ROWS))
    split_options = {
        "measures": len(binning.edges),
        "allowed": binning.parts_sample,
        "tie": TIE_TOLERANCE,
    }
    select_splits = partial(best_splits, sizes=sizes, **split_options)
    max_nodes = max(MAX_PASS_BYTES // (16 * sum(sizes)), 1)
    builders = [_TreeBuilder(binning) for _ in range(trees)]
    for _ in range(depth):
        flat_trees = [builder.flat() for builder in builders]
        for runs in _plan_passes(
            [builder.next_level() for builder in builders], max_nodes
        ):
            active_trees = {tree_idx: flat_trees[tree_idx] for tree_idx, *_ in runs}
            histograms = blocks_rdd.mapPartitions(
                partial(build_histograms, trees=active_trees, runs=runs)
            ).reduceByKey(np.add)
            splits_by_run = histograms.mapValues(select_splits).collectAsMap()
            for tree_idx, start, stop in runs:
                for node, split, means in zip(
                    range(start, stop), *splits_by_run[tree_idx, start, stop]
                ):
                    builders[tree_idx].settle(node, split, means)
    return [builder.flat() for builder in builders]
