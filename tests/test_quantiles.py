"""Tests comparing exact quantiles with NumPy, using coarse grids to force multi-scan searches."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df
from tilth.operators import lookups, quantiles
from tilth.operators.outliers import remove_outliers
from tilth.operators.profile import describe
from tilth.operators.quantiles import exact_quantiles

PROBABILITIES = [0.25, 0.5, 0.75]
_RNG = np.random.default_rng(1)
GROUPS = {
    "interpolated": [1.0, 2.0, 3.0, 10.0],
    "single": [-4.5],
    "zeros": [0.0, -0.0, 0.0, 5e-324, -5e-324],
    "mostly one value": [7.0] * 300 + _RNG.normal(7, 0.001, 400).tolist(),
    "narrow": (1e9 + _RNG.uniform(0, 1e-3, 500)).tolist(),
    "neighbouring doubles": [1 + step * math.ulp(1) for step in range(200)],
    "all magnitudes": [
        sign * 10.0**power for sign in (-1, 1) for power in range(-300, 301, 7)
    ],
}


@pytest.fixture
def coarse_grids(monkeypatch):
    monkeypatch.setattr(quantiles, "CELLS", 8)
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 10)


@pytest.mark.parametrize("name", GROUPS)
def test_quantiles_match_numpy_for_edge_cases(spark, coarse_grids, name):
    df = make_df(spark, [*GROUPS[name], None, math.nan, math.inf], x="double")
    assert (
        exact_quantiles(df, "x", PROBABILITIES)
        == np.quantile(GROUPS[name], PROBABILITIES).tolist()
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1), st.floats(0, 1))
def test_quantiles_match_numpy_for_arbitrary_values(spark, values, probability):
    actual = exact_quantiles(make_df(spark, values, x="double"), "x", [probability])
    assert actual == pytest.approx([np.quantile(values, probability)], rel=1e-12)


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_grouped_quartiles_match_numpy(
    spark, coarse_grids, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (name, value)
        for name, values in GROUPS.items()
        for value in [*values, math.nan]
    ]
    df = make_df(
        spark, [*rows, ("no values", None), (None, 1.0)], name="string", x="double"
    )
    summary_rows = describe(df, ["x"], by=["name"]).collect()
    actual = {row.name: [row.q1, row.median, row.q3] for row in summary_rows}
    assert actual.pop("no values") == [None] * 3
    assert actual.keys() == GROUPS.keys()
    for name, values in GROUPS.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-15, abs=0
        )


def test_rank_columns_handles_columns_converging_after_different_scans(
    spark, coarse_grids
):
    columns = {
        "first": "1",
        "narrow": "1e9D + id",
        "wide": "id",
        "last": "2",
        "empty": "NULL",
    }
    df = spark.range(401).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    ranked = quantiles.rank_columns(df, list(columns), PROBABILITIES)
    assert [ranked[name].quantile(0.75) for name in columns] == [
        1,
        1e9 + 300,
        300,
        2,
        None,
    ]


def test_exact_quantiles_returns_none_without_finite_values(spark):
    assert (
        exact_quantiles(
            make_df(spark, [None, math.nan], x="double"), "x", PROBABILITIES
        )
        is None
    )


def test_remove_outliers_filters_columns_sequentially(spark):
    # The IQR fences for b are -6 and 14 over all rows, but -1 and 7 after removing a's outlier.
    values = [(1, 1), (1, 2), (1, 3), (1, 4), (1, 8), (99, 9)]
    inliers_df = remove_outliers(make_df(spark, values, a="int", b="int"), ["a", "b"])
    assert sorted(inliers_df.collect()) == values[:4]
