"""Tests for rounding and tie-breaking in histograms, densities, correlations and model metrics."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tests import brute_force
from tests.support import assert_same_rows, make_df, get_query_plan, collect_rows
from tilth.jobs.farm_report import write_farm_report
from tilth.ml import baselines
from tilth.ml.metrics import (
    class_counts,
    classification_report,
    confusion_counts,
    compute_regression_metrics,
)
from tilth.ml.scaling import fit_scaler
from tilth.operators.aggregates import (
    to_partial_aggregates,
    select_highest_and_lowest,
    means_by,
)
from tilth.operators.cleaning import drop_incomplete
from tilth.operators.correlation import compute_correlations
from tilth.operators.density import density_curves
from tilth.operators.encoding import Encoding, fit_encoding
from tilth.operators.histograms import Bins, automatic_bins, histograms
from tilth.operators.offsets import offset_gaps
from tilth.plans.crops import crop_baseline_report
from tilth.sources.datasets import load

_RNG = np.random.default_rng(2)
DISTRIBUTIONS = {
    "on the edges": [0.0, 0.3, 0.6, 0.7, 1.0],
    "tenths": [step / 10 for step in range(-30, 71)],
    "constant": [4.0] * 5,
    "heavy tail": _RNG.lognormal(0, 2, 400).tolist(),
    "far from zero": (1e9 + _RNG.normal(0, 1, 400)).tolist(),
}


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_histogram_edges_and_counts_match_numpy(spark, name):
    values = DISTRIBUTIONS[name]
    df = make_df(spark, [*values, None, math.inf], x="double")
    ten_bins = {"x": Bins.spanning(min(values), max(values), 10)}
    for bins, numpy_bins in [(ten_bins, 10), (automatic_bins(df, ["x"]), "auto")]:
        counts, edges = np.histogram(values, numpy_bins)
        actual_df = (
            histograms(df, bins)
            .orderBy("bin")
            .select("lower_edge", "upper_edge", "records")
        )
        assert actual_df.collect() == list(zip(edges, edges[1:], counts))


def test_histogram_uses_last_matching_bin_for_duplicate_edges(spark):
    values = [1.0, 1 + math.ulp(1), 1 + 2 * math.ulp(1)]
    bins = histograms(
        make_df(spark, values, x="double"), {"x": Bins(1.0, values[-1], 10)}
    ).collect()
    expected = [
        max(row.bin for row in bins if row.lower_edge <= value) for value in values
    ]
    assert sorted(row.bin for row in bins if row.records) == expected


@pytest.mark.parametrize("name", ["on the edges", "tenths", "heavy tail"])
def test_density_curves_match_brute_force_kde(spark, name):
    values = DISTRIBUTIONS[name]
    curve = (
        density_curves(make_df(spark, values, x="double"), ["x"])
        .orderBy("point")
        .collect()
    )
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    grid = np.linspace(min(values), max(values), 200)
    expected = brute_force.kernel_density(values, grid, bandwidth)
    assert [point.density for point in curve] == pytest.approx(
        expected, rel=1e-10, abs=1e-30
    )


@pytest.mark.parametrize("typo", [3e30, -3e30])
def test_density_stays_accurate_with_extreme_outlier_in_another_group(spark, typo):
    inliers = [0.0, 1.0, 3.0]
    values = [*(("plain", value) for value in inliers), ("wild", 1.0), ("wild", typo)]
    curves_df = density_curves(
        make_df(spark, values, name="string", y="double"), ["y"], by=["name"]
    )
    grid, densities = zip(
        *curves_df.where("name = 'plain'").select("x", "density").collect()
    )
    expected = brute_force.kernel_density(
        inliers, grid, np.std(inliers, ddof=1) * 3**-0.2
    )
    assert densities == pytest.approx(expected, rel=1e-10, abs=0)


def test_raises_when_range_or_variance_overflows_double(spark):
    df = make_df(spark, [-1.7e308, 0.0, 1.7e308], y="double")
    with pytest.raises(OverflowError, match="too wide"):
        automatic_bins(df, ["y"])
    with pytest.raises(OverflowError, match="variance of .'y'"):
        fit_scaler(df, Encoding(["y"]))
    with pytest.raises(SparkRuntimeException, match="range of y"):
        density_curves(df, ["y"])


def test_density_curve_is_empty_for_constant_column(spark):
    assert density_curves(make_df(spark, [0.1] * 7, x="double"), ["x"]).isEmpty()


def test_correlations_are_numerically_stable_with_large_means(spark):
    samples = _RNG.integers(0, 64, (3, 500)) / 8
    pdf = pd.DataFrame(
        {"a": samples[0], "b": samples[0] + samples[1], "c": samples[2], "d": 0.1}
    )
    pdf = pdf.mask(_RNG.random(pdf.shape) < 0.2)
    df = spark.createDataFrame(pdf + 1e6).repartition(5)
    actual_pdf = compute_correlations(df, Encoding(list(pdf))).toPandas()
    matrix = actual_pdf.pivot(index="x_column", columns="y_column", values="r")
    np.testing.assert_allclose(matrix, pdf.corr(), atol=1e-10)


@pytest.mark.parametrize("wild", [1e200, 1.7e308, 1e-200])
def test_correlations_handle_values_whose_squares_overflow_or_underflow(spark, wild):
    scale = min(wild, 1.0)
    values = [
        (3 * scale, -3 * scale, 1.0),
        (2 * scale, -2 * scale, 0.0),
        (wild, -wild, None),
    ]
    df = make_df(spark, values, a="double", b="double", c="double").repartition(2)
    actual = {
        row[:2]: row.r
        for row in compute_correlations(df, Encoding(df.columns)).collect()
    }
    assert actual["a", "b"] == pytest.approx(-1)
    assert wild > 1e300 or actual["a", "c"] == pytest.approx(1)


def test_farm_report_handles_extreme_outlier(spark, folders, tmp_path):
    records_df = load(spark, folders["constant"], "farm_records")
    outlier_df = records_df.limit(1).withColumns(
        {"seq": lit(-1), "yield_tons": lit(1e200)}
    )
    records_df.union(outlier_df).write.parquet(f"{tmp_path}/records")
    report_path = write_farm_report(spark, f"{tmp_path}/records", f"{tmp_path}/report")
    curve = (
        spark.read.parquet(f"{report_path}/histogram_curves").orderBy("point").collect()
    )
    values = [0] * records_df.count() + [1]
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    expected = brute_force.kernel_density(values, np.linspace(0, 1, 200), bandwidth)
    assert [point.density * 1e200 for point in curve] == pytest.approx(
        expected, rel=1e-9
    )


def test_highest_and_lowest_means_break_ties_alphabetically(spark):
    # All non-null means are 0.2, although their floating-point sums round differently.
    amounts = {
        "Clay": [0.2],
        "Loamy": [0.1, 0.2, 0.3],
        "Peaty": [0.3, 0.2, 0.1],
        "Ash": [None],
    }
    values = [("Rice", soil, amount) for soil in amounts for amount in amounts[soil]]
    df = make_df(spark, values, crop="string", soil="string", x="double").coalesce(1)
    means_df = means_by(to_partial_aggregates(df, ["x"]), ["crop", "soil"], "x")
    ranked_df = select_highest_and_lowest(means_df, ["crop"], "soil", "mean").select(
        "direction", "soil"
    )
    assert ranked_df.collect() == [("highest", "Clay"), ("lowest", "Clay")]


def test_detects_offset_gaps_at_bitmap_word_and_block_boundaries(spark):
    offsets = [
        -65,
        -1,
        *range(62, 200),
        255,
        256,
        2**20 - 1,
        2**20,
        2**21 + 1,
        2**63 - 1,
    ]
    df = make_df(
        spark, [(0, offset) for offset in offsets], part="int", msg_offset="bigint"
    )
    expected = [
        (0, a + 1, b - 1, b - a - 1) for a, b in zip(offsets, offsets[1:]) if b > a + 1
    ]
    assert sorted(offset_gaps(df, ["part"]).collect()) == expected


def test_scaler_uses_population_stddev_and_only_centres_constant_columns(spark):
    train_df = make_df(
        spark, [(x, 0.1) for x in (1, 2, 3, 10)], x="int", constant="double"
    )
    scaler = fit_scaler(train_df, Encoding(["x", "constant"]))
    (scaled,) = (
        make_df(spark, [(9, 2.1)], x="int", constant="double")
        .select(scaler.array())
        .first()
    )
    assert scaled == pytest.approx([5 / math.sqrt(12.5), 2.0])


def test_high_cardinality_one_hot_encoding_drops_first_category(spark):
    crops = [f"crop {i:03}" for i in range(70)]
    encoding = fit_encoding(make_df(spark, crops, crop="string"), [], ["crop"])
    encoded_df = encoding.coded(make_df(spark, crops, crop="string"))
    features_df = encoded_df.select(
        encoding.flags("crop"), fit_scaler(encoded_df, encoding).array()
    )
    one_hot, scaled = zip(*features_df.collect())
    expected = np.eye(70)[:, 1:]
    np.testing.assert_array_equal(one_hot, expected)
    np.testing.assert_allclose(
        scaled, (expected - expected.mean(axis=0)) / expected.std(axis=0)
    )
    feature_names = [name for _, name in sorted(encoding.features(spark).collect())]
    assert feature_names == [f"crop_{crop}" for crop in crops[1:]]


def test_constant_target_r2_is_one_or_zero_and_ties_select_first_model(spark):
    df = make_df(spark, [0.1] * 3, y="double").selectExpr(
        "y", "y + 1 AS off", "y AS b", "y AS a"
    )
    metrics_df = compute_regression_metrics(df, "y", ["off", "b", "a"]).select(
        "model", "r2", "is_best"
    )
    assert metrics_df.collect() == [
        ("off", 0.0, False),
        ("b", 1.0, True),
        ("a", 1.0, False),
    ]


def test_classification_report_includes_label_only_and_prediction_only_classes(spark):
    pairs = [("tea", "tea"), ("tea", "flax"), ("oat", "tea"), ("", "")]
    confusion_df = confusion_counts(
        make_df(spark, pairs, a="string", b="string"), "a", "b"
    )
    report_df = classification_report(class_counts(confusion_df))
    assert_same_rows(collect_rows(report_df), brute_force.class_report(pairs))


def test_nearest_centroid_multi_scan_matches_single_scan(spark, folders, monkeypatch):
    samples_df = drop_incomplete(load(spark, folders["odd"], "soil_samples"))
    single_scan_rows = collect_rows(baselines.predict_nearest_centroid(samples_df))
    monkeypatch.setattr(baselines, "MEANS_PER_SCAN", 5)
    assert_same_rows(
        collect_rows(baselines.predict_nearest_centroid(samples_df)), single_scan_rows
    )


def test_nearest_centroid_uses_no_python_udfs(spark, folders):
    assert "Python" not in get_query_plan(
        crop_baseline_report(spark, folders["sample"])
    )
