"""Test training invariants and model persistence."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.support import assert_same_rows, make_df, collect_rows
from tilth.jobs.soil_preparation import prepare_samples
from tilth.ml.crops import CropModel, fit_crop_model
from tilth.ml.importance import compute_permutation_importance, build_permuted_samples
from tilth.ml.least_squares import _solve_conjugate_gradient
from tilth.ml.store import resolve_latest_version, publish_model
from tilth.ml.trees import Boosting, Forest
from tilth.ml.yields import (
    BOOSTED_MODELS,
    LeastSquares,
    YieldData,
    fit_linear_yield,
    predict_yields,
    prepare_yield_data,
)
from tilth.operators import lookups
from tilth.records import SOIL_LAYOUT, SOIL_MEASURES, YIELD_COLUMN
from tilth.sources.datasets import load

SMALL_MODELS = {
    "linear": LeastSquares(),
    "forest": Forest(trees=5, depth=3),
    "boosted": Boosting(0.3, trees=3, depth=3),
}


@pytest.fixture(scope="module")
def samples(spark, folders):
    return prepare_samples(load(spark, folders["odd"], "soil_samples")).survivors


def test_models_are_independent_of_holdout_targets_and_partitioning(spark, folders):
    data = prepare_yield_data(load(spark, folders["odd"], "farm_records"))
    altered_yields = when(col("split") == "test", -1e6).otherwise(col(YIELD_COLUMN))
    altered_data = YieldData(
        data.rows.withColumn(YIELD_COLUMN, altered_yields).repartition(5), data.encoding
    )
    before, after = (
        predict_yields(d.fit(SMALL_MODELS), data.rows) for d in (data, altered_data)
    )
    assert_same_rows(collect_rows(after), collect_rows(before), absolute=1e-9)


def test_large_training_set_fits_single_forest_on_all_rows(spark, folders):
    data = prepare_yield_data(load(spark, folders["largest"], "farm_records"))
    regressor = data.fit({"forest": Forest(depth=1)})["forest"]
    clean_df = prepare_samples(
        load(spark, folders["largest"], "soil_samples")
    ).survivors
    classifier = fit_crop_model(clean_df, Forest(depth=1))
    assert regressor.ensemble.getFeatureSubsetStrategy() == "all"
    for forest, df in [(regressor.ensemble, data.train), (classifier.forest, clean_df)]:
        assert (forest.getNumTrees, forest.getSeed()) == (
            100,
            42,
        ) and df.count() > 30_000
        bootstrap_sizes = [
            tree._java_obj.rootNode().impurityStats().count() for tree in forest.trees
        ]
        assert bootstrap_sizes == pytest.approx([df.count()] * 100, rel=0.03)


def test_each_booster_outperforms_its_first_tree(spark, folders):
    data = prepare_yield_data(load(spark, folders["larger"], "farm_records"))
    for model in data.fit(BOOSTED_MODELS).values():
        errors = model.errors_by_round(data.test, YIELD_COLUMN)
        assert errors[-1] < 0.6 * errors[0]
        mse_df = model.predict(data.test, "guess").selectExpr(
            f"avg(pow(guess - {YIELD_COLUMN}, 2))"
        )
        assert errors[-1] == pytest.approx(mse_df.first()[0])


def test_distributed_least_squares_matches_local_solution(spark, folders, monkeypatch):
    df = load(spark, folders["sample"], "farm_records").withColumns(
        {name: lit("one") for name in ("crop_type", "irrigation_type", "soil_type")}
    )
    df = df.where("season IN ('Rabi', 'Zaid')")
    local_weights = fit_linear_yield(df, use_farm_code=False).weights
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 1000)
    np.testing.assert_allclose(
        fit_linear_yield(df, use_farm_code=False).weights, local_weights
    )


def test_conjugate_gradient_finds_minimum_norm_solution_for_collinear_indicators():
    rng = np.random.default_rng(5)
    for _ in range(200):
        num_rows, cardinality = rng.integers(3, 400), rng.integers(2, 30)
        codes = np.minimum(rng.zipf(1.5, (3, num_rows)), cardinality) - 1
        indicators = [np.eye(cardinality)[column] for column in (*codes, codes[0] // 2)]
        table = np.column_stack([rng.lognormal(size=(num_rows, 4)), *indicators])
        table = (table - table.mean(axis=0)) / np.where(
            table.std(axis=0), table.std(axis=0), 1
        )
        target, features = table[:, 0], table[:, 1:]
        actual = _solve_conjugate_gradient(
            (features.T @ features / num_rows).dot, target @ features / num_rows
        )
        np.testing.assert_allclose(
            actual, np.linalg.lstsq(features, target, 1e-9)[0], atol=1e-8
        )


def test_each_permutation_changes_only_one_measure(samples):
    variants = build_permuted_samples(samples).toPandas().set_index("seq").sort_index()
    original = variants[variants.shuffled == ""][SOIL_LAYOUT.names]
    for measure in SOIL_MEASURES:
        variant = variants[variants.shuffled == measure][SOIL_LAYOUT.names]
        assert sorted(variant[measure]) == sorted(original[measure])
        assert list(variant.columns[(variant != original).any()]) == [measure]


def test_only_predictive_measure_has_nonzero_importance(samples):
    df = samples.withColumns({name: lit(1) for name in SOIL_MEASURES if name != "ph"})
    df = df.withColumns(
        {"ph": expr("double(seq % 5)"), "label": expr("string(seq % 5)")}
    )
    importances = compute_permutation_importance(
        fit_crop_model(df, Forest(trees=10)), df
    ).collect()
    assert [
        (row.measure, row.importance > 0.5) for row in importances if row.importance
    ] == [("ph", True)]


def test_forest_predictions_are_unchanged_after_reload(spark, samples, tmp_path):
    model = fit_crop_model(samples, Forest(trees=10, depth=4))
    publish_model(spark, fit_crop_model(samples.limit(0)), str(tmp_path))
    publish_model(spark, model, str(tmp_path))

    reloaded = CropModel.load(spark, resolve_latest_version(spark, str(tmp_path)))
    predictions = collect_rows(reloaded.predict(samples))
    assert_same_rows(predictions, collect_rows(model.predict(samples)))
    correct = [row["label"] == row["predicted_label"] for row in predictions]
    assert sum(correct) > 0.9 * len(correct)


def test_model_trained_on_one_sample_always_predicts_its_label(spark, samples):
    train_df = make_df(
        spark, [(1, 2, 3, 20.0, 60.0, 7.0, 90.0, "o'ats")], **SOIL_LAYOUT.fields
    )
    predictions = fit_crop_model(train_df).predict(samples).select("predicted_label")
    assert predictions.distinct().collect() == [("o'ats",)]


def test_forest_predictions_stay_within_training_range_despite_rounding(spark, folders):
    data = prepare_yield_data(load(spark, folders["constant"], "farm_records"))
    predictions = predict_yields(data.fit({"forest": Forest()}), data.rows)
    assert predictions.select(YIELD_COLUMN, "forest").distinct().collect() == [
        (0.7, 0.7)
    ]
