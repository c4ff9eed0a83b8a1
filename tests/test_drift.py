"""The two-sample Kolmogorov-Smirnov (KS) distance is exact despite sorting few of the values."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import randn

from tests.support import make_df
from tilth.operators import drift, lookups
from tilth.operators.drift import compare_distributions, value_counts
from tilth.operators.numbering import running_totals

_RNG = np.random.default_rng(5)
SAMPLES = {
    "alike": _RNG.normal(20, 5, (2, 3000)),
    "shifted": (_RNG.normal(0, 1, 2000), _RNG.normal(0.3, 1, 500)),
    "one cell": 1e9 + _RNG.uniform(0, 1e-3, (2, 400)),
    "mostly one value": [[7.0] * 300 + [*_RNG.normal(7, 0.01, 400)] for _ in range(2)],
    "equal": [_RNG.uniform(-2, -1, 900)] * 2,
    "zeros": ([0.0, -0.0, 1e-300, 3e-300], [-0.0, -0.0, -1e-300]),
    "huge": ([1.7e308] * 3 + [1.70001e308], [-1.7e308, *[1.700005e308] * 4]),
    "constant": ([0.1] * 3, [0.1] * 7),
    "only stored": ([1.0, 1.00001], []),
    "only fed": ([], [1.0, 1.00001]),
    "no values": ([], []),
}


def approx_mean(values):
    mean = math.fsum(value / len(values) for value in values)
    return pytest.approx(mean, rel=1e-12, abs=0) if len(values) else None


def exact_ks_distance(stored, feed):
    if not (len(stored) and len(feed)):
        return None
    samples = np.sort(stored), np.sort(feed)
    stored_cdf, feed_cdf = (
        np.searchsorted(s, [*stored, *feed], "right") / len(s) for s in samples
    )
    return abs(stored_cdf - feed_cdf).max()


@pytest.mark.parametrize(
    "fineness, broadcast_bytes",
    [(drift.GRID_FINENESS, lookups.BROADCAST_BYTES), (0.1, 0)],
)
def test_ks_distance_is_exact_on_any_grid(
    spark, settings, monkeypatch, fineness, broadcast_bytes
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(drift, "GRID_FINENESS", fineness)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)

    def make_counts_df(index):
        # Keep duplicate values in separate rows, as if they arrived in separate batches.
        rows = [
            (name, float(value), 1)
            for name in SAMPLES
            for value in SAMPLES[name][index]
        ]
        return make_df(spark, rows, measure="string", value="double", records="bigint")

    actual = compare_distributions(
        make_counts_df(0), make_counts_df(1), list(SAMPLES)
    ).collect()
    assert sorted(row.measure for row in actual) == sorted(SAMPLES)
    for row in actual:
        samples = SAMPLES[row.measure]
        assert [row.stored_count, row.feed_count] == [len(sample) for sample in samples]
        assert [row.stored_mean, row.feed_mean] == [
            approx_mean(sample) for sample in samples
        ]
        assert row.distance == exact_ks_distance(*samples), row.measure


@pytest.mark.parametrize("stored", [[], [None, math.nan, math.inf]])
def test_sample_without_finite_values_has_null_mean_and_distance(spark, stored):
    counts = [
        value_counts(make_df(spark, x, x="double"), ["x"])
        for x in (stored, [2.0, None, 2.0])
    ]
    assert compare_distributions(*counts, ["x"]).collect() == [
        ("x", 0, 2, None, 2.0, None)
    ]


def test_few_values_are_sorted_even_without_drift(spark, monkeypatch):
    sorted_row_counts = []

    def running_totals_spy(df, *args):
        sorted_row_counts.append(df.count())
        return running_totals(df, *args)

    monkeypatch.setattr(drift, "running_totals", running_totals_spy)
    range_df = spark.range(100_000, numPartitions=4)
    samples = [range_df.select((20 + 3 * randn(seed)).alias("x")) for seed in (10, 20)]
    actual = compare_distributions(
        *(value_counts(df, ["x"]) for df in samples), ["x"]
    ).first()
    assert actual.distance == exact_ks_distance(
        *(df.toArrow()["x"].to_numpy() for df in samples)
    )
    assert sum(sorted_row_counts) < 50_000
