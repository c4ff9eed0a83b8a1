"""Deterministic sampling by seed and row key, independent of file layout, order and retries."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when, xxhash64

from tilth.operators.quantiles import compute_order_statistics

SEED = 42
TEST_FRACTION = Fraction(1, 5)

# Single-scan sampling sends each partition's top-N rows to one task. Above this many candidates,
# the same sample is selected by computing a hash threshold and filtering on it.
MAX_SAMPLE_CANDIDATES = 5_000_000


def sampling_hash(key: Sequence[str], seed: int = SEED) -> Column:
    """Hash the key for a seeded pseudorandom order. Collision-free for a single bigint key."""
    return xxhash64(lit(seed), *key)


def _is_sampled(
    rows: DataFrame, hash_col: Column, get_sample_size: Callable[[int], int]
) -> Column:
    """Build a predicate matching the ``get_sample_size(count)`` rows with the lowest hashes."""
    (stats,) = compute_order_statistics(
        rows, [hash_col], lambda count: [get_sample_size(count) - 1]
    )
    return hash_col <= lit(max(stats.value_at.values(), default=None))


def train_test_split(
    rows: DataFrame,
    key: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: "test" for exactly ``test_fraction`` of the rows, rounded up, else "train".

    ``key`` must be unique. The hash threshold is computed once and then compared with each row's
    hash, so the table is neither sorted nor shuffled.
    """
    if not 0 < test_fraction <= 1:
        raise ValueError(f"a test share lies above 0 and up to 1: {test_fraction}")
    is_test = _is_sampled(
        rows, sampling_hash(key, seed), lambda count: math.ceil(count * test_fraction)
    )
    return rows.withColumn("split", when(is_test, "test").otherwise("train"))


@dataclass(frozen=True)
class SplitTable:
    """A DataFrame with a ``split`` column, exposing its training and test sets."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'")


def sample_rows(
    rows: DataFrame, key: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all if there are fewer."""
    if rows.rdd.getNumPartitions() * size <= MAX_SAMPLE_CANDIDATES:
        return rows.orderBy(sampling_hash(key, seed), *key).limit(size)
    return rows.where(
        _is_sampled(rows, sampling_hash(key, seed), lambda count: min(size, count))
    )
