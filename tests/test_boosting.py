"""Histogram-based boosting matches MLlib's model while storing far less data."""

import random

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from tests.support import make_df, get_query_plan
from tilth.functions.bins import node_histograms, predict_tree
from tilth.ml import boosting, trees
from tilth.ml.scaling import Scaler, fit_scaler
from tilth.ml.trees import Boosting, TrainingSet, TreeModel
from tilth.ml.yields import YieldData
from tilth.operators.encoding import Encoding
from tilth.records import YIELD_COLUMN

ENCODING = Encoding(["area", "water", "visits"], {"crop": 5, "soil": 40})
FIELDS = {
    **dict.fromkeys(["seq", *ENCODING.sizes], "bigint"),
    **dict.fromkeys([*ENCODING.measures, "harvest"], "double"),
}


def make_training_set(spark, size: int) -> TrainingSet:
    # Synthetic farm records.
    rng, farms = random.Random(size), []
    for seq in range(size):
        crop = rng.randrange(5)
        soil = rng.randrange(40)
        visits = float(rng.randrange(4))
        area = rng.lognormvariate(3, 1)
        water = round(rng.random(), 2)
        harvest = (
            area * (1 + crop) + 90 * water + 70 * (soil == 7) + rng.gauss(9 * visits, 5)
        )
        farms.append((seq, crop, soil, area, water, visits, harvest))
    df = make_df(spark, farms, **FIELDS)
    return TrainingSet(df, ["seq"], fit_scaler(df, ENCODING), "harvest")


def predictions(model, training: TrainingSet) -> np.ndarray:
    return (
        model.predict(training.rows, "guess")
        .toArrow()
        .sort_by("seq")["guess"]
        .to_numpy()
    )


@pytest.mark.parametrize("size", [1, 3000, 15_000])
def test_boosting_matches_mllib(spark, size):
    training = make_training_set(spark, size)
    params = {
        "maxIter": 7,
        "maxDepth": 4,
        "minInstancesPerNode": 20,
        **trees._MLLIB_PARAMS,
    }
    # MLlib fits each tree to twice the residual, so halve the step size to match the learning rate.
    expected = GBTRegressor(stepSize=0.15, **params).fit(training.examples)
    model = Boosting(0.3, trees=7, depth=4).fit_regressor(training)
    np.testing.assert_allclose(
        predictions(model, training),
        predictions(TreeModel(training.scaler, expected), training),
        rtol=1e-9,
    )
    errors = expected.evaluateEachIteration(training.examples, "squared")
    np.testing.assert_allclose(
        model.errors_by_round(training.rows, "harvest"), errors, rtol=1e-9
    )


def test_training_stores_one_byte_per_column_and_leaves_nothing_cached(
    spark, monkeypatch
):
    monkeypatch.delattr(Scaler, "vector")
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    training = make_training_set(spark, 3000)
    Boosting(0.3, trees=6, depth=4).fit_regressor(training)
    num_bytes = (
        training.binned[0].selectExpr("sum(length(codes) + length(targets))").first()[0]
    )
    assert num_bytes == 3000 * (5 + 8)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_model_is_independent_of_partitioning_caching_and_merge_strategy(
    spark, monkeypatch
):
    learner = Boosting(0.3, trees=5, depth=2)
    training = make_training_set(spark, 3000)
    expected = predictions(learner.fit_regressor(training), training)
    monkeypatch.setattr(trees, "MAX_BINNED_TASK_ROWS", 500)
    monkeypatch.setattr(boosting, "LEVELS_PER_CACHE", 1)
    monkeypatch.setattr(boosting, "MAX_CHAINED_CACHES", 3)
    monkeypatch.setattr(boosting, "MAX_FETCHED_BYTES", 0)
    partitioned = make_training_set(spark, 3000)
    assert partitioned.binned[0].rdd.getNumPartitions() == 6
    np.testing.assert_allclose(
        predictions(learner.fit_regressor(partitioned), partitioned), expected, 1e-12
    )


def test_shallow_trees_take_about_one_pass_each_without_changing_model(
    spark, monkeypatch
):
    learner = Boosting(0.03, trees=30, depth=2)
    training = make_training_set(spark, 3000)
    passes = []
    original_histograms = boosting._Residuals.histograms

    def histograms_spy(residuals, nodes):
        passes.append(bool(nodes))
        return original_histograms(residuals, nodes)

    monkeypatch.setattr(boosting._Residuals, "histograms", histograms_spy)
    fitted_trees = learner.fit_regressor(training).ensemble.trees
    assert len(fitted_trees) == 30 and sum(passes) <= 36
    monkeypatch.setattr(boosting, "LIKELY_SPLITS", 0)
    assert learner.fit_regressor(training).ensemble.trees == fitted_trees


def test_boosters_share_binned_data_and_score_without_feature_vectors(spark):
    training = make_training_set(spark, 300)
    scored_df = training.rows
    blocks = training.binned[0]
    for name, rate in {"fast": 0.3, "slow": 0.03}.items():
        scored_df = (
            Boosting(rate, trees=2, depth=2)
            .fit_regressor(training)
            .predict(scored_df, name)
        )
    assert training.binned[0] is blocks
    assert "json" not in get_query_plan(scored_df).lower()
    assert scored_df.where("fast != slow").count() == 300


def test_jointly_trained_boosters_share_passes_and_match_separate_fits(
    spark, monkeypatch
):
    df = make_training_set(spark, 15_000).rows
    data = YieldData(
        df.selectExpr("*", f"harvest AS {YIELD_COLUMN}", "'train' AS split"), ENCODING
    )
    learners = {
        "a": Boosting(0.3, 2, 4),
        "b": Boosting(0.03, 7, 3),
        "c": Boosting(0.1, 5, 2),
    }
    pass_counts = []
    original_histograms = boosting._Residuals.histograms

    def histograms_spy(residuals, nodes):
        pass_counts[-1] += bool(nodes)
        return original_histograms(residuals, nodes)

    def fit_trees(*names):
        pass_counts.append(0)
        models = data.fit({name: learners[name] for name in names})
        return [(name, model.ensemble.trees) for name, model in models.items()]

    monkeypatch.setattr(boosting._Residuals, "histograms", histograms_spy)
    separate_fits = [fit_trees(name)[0] for name in learners]
    # Force residuals to be re-cached while other models are partway through a tree.
    monkeypatch.setattr(boosting, "LEVELS_PER_CACHE", 4)
    monkeypatch.setattr(boosting, "MAX_CHAINED_CACHES", 3)
    assert fit_trees(*learners) == separate_fits
    assert pass_counts[-1] == max(pass_counts[:-1])


@pytest.mark.parametrize("most_cells", [0, 1 << 13, 1 << 20])
@pytest.mark.parametrize("sizes", [[32, 32, 5], [16, 16], [32, 256, 1], [32, 70_000]])
def test_histograms_handle_overlapping_and_empty_nodes(sizes, most_cells):
    rng = np.random.default_rng(1)
    codes = np.array([rng.integers(0, size, 900) for size in sizes])
    codes, targets = (
        codes.astype(np.min_scalar_type(max(sizes))),
        rng.integers(-9, 9, 900) * 1.0,
    )
    node_masks = {(((0, code, True), True),): codes[0] <= code for code in range(9)}
    node_masks[((0, 3, True), True), ((0, 5, True), False)] = np.zeros(900, bool)
    node_masks[()] = np.ones(900, bool)
    nodes = {0: list(node_masks), 2: list(node_masks)[::-1], 3: list(node_masks)[-2:-1]}
    new_trees = {0: [((1, 7, True), 2.0, 5.0)], 2: [], 3: [((1, 7, True), 0.0, 0.0)]}
    residuals = {0: targets - np.where(codes[1] <= 7, 5, 2), 2: targets, 3: targets}
    slices = slice(400), slice(400, None)
    blocks = [(codes[:, rows], dict.fromkeys(nodes, targets[rows])) for rows in slices]

    def sum_by_bin(mask, weights):
        return np.hstack(
            [np.bincount(c[mask], weights[mask], n) for c, n in zip(codes, sizes)]
        )

    expected = [
        [
            sum_by_bin(node_masks[node], np.ones(900)),
            sum_by_bin(node_masks[node], residuals[model]),
        ]
        for model in nodes
        for node in nodes[model]
    ]
    (actual,) = node_histograms(blocks, nodes, new_trees, sizes, most_cells)
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("leaves", [1, 3, 256, 257, 700])
def test_predict_tree_reaches_every_leaf(leaves):
    def build_tree(low, high):
        if low == high:
            return float(low)
        threshold = (2 * low + high) // 3
        return (
            (0, threshold, True),
            build_tree(threshold + 1, high),
            build_tree(low, threshold),
        )

    codes = np.arange(leaves, dtype=np.uint16)[None]
    np.testing.assert_array_equal(
        predict_tree(codes, build_tree(0, leaves - 1)), codes[0]
    )
