"""Feature binning: up to 32 bins per numeric feature, and one bin per category.

A binned row takes one or two bytes per column, regardless of its one-hot encoded width. Numeric
features use MLlib's split thresholds, so forests and boosted trees share the same candidate splits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tilth.functions.bins import BLOCK_SCHEMA, Split, pack_blocks
from tilth.functions.sql import quoted
from tilth.ml.scaling import Scaler

MEASURE_BINS = 32

# Approximate sample size for computing bin edges. Trees are still trained on every row.
EDGE_SAMPLE_ROWS = 10_000

# The seed MLlib uses for that sample when the model seed is 42.
_EDGE_SAMPLE_SEED = 444206279

# Relative tolerance for treating gains as tied, so that rounding error does not decide the split.
TIE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Binning:
    """Bin ``edges`` for each standardised numeric feature.

    ``parts_sample`` is a mask over the splits. It is false for reference (first) categories, which
    are not features, and for indicators that are constant in the sample used to compute the edges.
    """

    scaler: Scaler
    edges: Sequence[np.ndarray]
    parts_sample: np.ndarray

    @cached_property
    def sizes(self) -> list[int]:
        """The number of bins in each column."""
        return [
            *(len(edges) + 1 for edges in self.edges),
            *self.scaler.encoding.sizes.values(),
        ]

    @cached_property
    def splits(self) -> list[Split]:
        """The candidate split for each bin of each column, in histogram order."""
        columns = enumerate(self.sizes)
        return [
            (i, code, i < len(self.edges))
            for i, size in columns
            for code in range(size)
        ]

    def matched(self, histogram: np.ndarray) -> np.ndarray:
        """Return the totals of the rows matching each split, with zero for reference categories."""
        columns = np.split(histogram.copy(), np.cumsum(self.sizes)[:-1], axis=1)
        for numeric_bins in columns[: len(self.edges)]:
            numeric_bins[:] = numeric_bins.cumsum(axis=1)
        for category_bins in columns[len(self.edges) :]:
            category_bins[:, 0] = 0
        return np.hstack(columns)

    def total(self, histogram: np.ndarray) -> np.ndarray:
        """Return the totals over all rows counted in a histogram."""
        return histogram[:, : self.sizes[0]].sum(axis=1)

    def inputs(self) -> list[Column]:
        """Return the column expressions to bin. Rows must be complete and encoded."""
        encoding = self.scaler.encoding
        exprs = [
            *map(self.scaler.measure, encoding.measures),
            *map(quoted, encoding.sizes),
        ]
        return [expr(sql).alias(f"_{i}") for i, sql in enumerate(exprs)]

    def blocks(self, df: DataFrame, target: str) -> DataFrame:
        """Pack complete, encoded rows into blocks of bin codes and targets."""
        pack = partial(pack_blocks, edges=self.edges, sizes=self.sizes)
        examples = df.select(*self.inputs(), col(target).cast("double"))
        return examples.mapInArrow(pack, BLOCK_SCHEMA)


def _compute_bin_edges(sample: np.ndarray, expected_rows: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges at midpoints between sample values."""
    # As in MLlib, pad an undersized sample with zeros (the mean after standardisation).
    padded = np.append(sample, np.zeros(max(expected_rows - len(sample), 0)))
    values, counts = np.unique(padded, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= MEASURE_BINS:
        return midpoints
    edges, cumulative_counts = [], counts.cumsum()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(edges) + 1) * expected_rows / MEASURE_BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return np.array(edges)


def fit_binning(df: DataFrame, scaler: Scaler) -> Binning:
    """Fit bins on the rows that ``scaler`` was fitted on. Sampling depends on row position."""
    spark, encoding = df.sparkSession, scaler.encoding
    sample = df.selectExpr(
        *map(scaler.measure, encoding.measures), *map(quoted, encoding.sizes)
    )
    if scaler.rows > EDGE_SAMPLE_ROWS:
        # PySpark does not wrap this JVM sampler, and its own select different rows than MLlib.
        fraction = EDGE_SAMPLE_ROWS / scaler.rows
        jdf = sample._jdf
        sampled_rdd = jdf.javaRDD().sample(False, fraction, _EDGE_SAMPLE_SEED)
        sample = DataFrame(
            jdf.sparkSession().createDataFrame(sampled_rdd, jdf.schema()), spark
        )
    expected_rows = min(scaler.rows, EDGE_SAMPLE_ROWS)
    columns = [column.to_numpy() for column in sample.toArrow().columns]
    edges = [
        _compute_bin_edges(values, expected_rows)
        for values in columns[: len(encoding.measures)]
    ]
    split_masks = [np.ones(len(column_edges) + 1, bool) for column_edges in edges]
    for codes, size in zip(columns[len(edges) :], encoding.sizes.values()):
        counts = np.bincount(codes, minlength=size)
        split_masks.append(
            (np.arange(size) > 0) & (counts > 0) & (counts < expected_rows)
        )
    return Binning(scaler, edges, np.concatenate(split_masks))
