"""Histogram-based random forests match MLlib's model without its per-row overhead."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.test_boosting import ENCODING, predictions, make_training_set
from tilth.ml import forests, trees
from tilth.ml.scaling import Scaler, fit_scaler
from tilth.ml.trees import Forest, TrainingSet, TreeModel
from tilth.operators.encoding import Encoding


def assert_same_as_mllib(forest: Forest, training: TrainingSet, monkeypatch) -> None:
    expected = forest.fit_regressor(training)
    monkeypatch.setattr(trees, "MAX_MLLIB_FOREST_ROWS", 0)
    model = forest.fit_regressor(training)
    assert isinstance(expected, TreeModel) and isinstance(model, forests.ForestModel)
    np.testing.assert_allclose(
        predictions(model, training), predictions(expected, training), 1e-9
    )


@pytest.mark.parametrize("size", [1, 15_000])
def test_forest_matches_mllib(spark, monkeypatch, size):
    assert_same_as_mllib(
        Forest(trees=7, depth=4), make_training_set(spark, size), monkeypatch
    )


def test_model_is_independent_of_block_batch_and_pass_sizes(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    monkeypatch.setattr(forests, "BLOCK_ROWS", 256)
    monkeypatch.setattr(forests, "MAX_PASS_BYTES", 10_000)
    assert_same_as_mllib(
        Forest(trees=3, depth=3), make_training_set(spark, 3000), monkeypatch
    )


def test_rare_category_split_candidates_match_mllib(spark, monkeypatch):
    is_rare = col("seq") < 300
    soil = when(is_rare, col("seq") + 40).otherwise(col("soil"))
    harvest = col("harvest") + when(is_rare, 1e5 / (col("seq") + 1)).otherwise(0)
    df = make_training_set(spark, 30_000).rows.withColumns(
        {"soil": soil, "harvest": harvest}
    )
    scaler = fit_scaler(df, Encoding(ENCODING.measures, {"crop": 5, "soil": 340}))
    training = TrainingSet(df, ["seq"], scaler, "harvest")
    assert not training.binning.parts_sample.all()
    assert_same_as_mllib(Forest(trees=3, depth=3), training, monkeypatch)


def test_passes_are_bounded_and_cover_every_node():
    passes = list(forests._plan_passes([range(3, 7), range(1, 1), range(3, 5)], 3))
    assert passes == [[(0, 3, 6)], [(0, 6, 7), (2, 3, 5)]]


def test_large_training_set_needs_no_feature_vectors(spark, monkeypatch):
    monkeypatch.delattr(Scaler, "vector")
    # Synthetic farm records.
    farms_df = spark.range(120_000).selectExpr(
        "id AS seq", "id % 3 AS crop", "id % 2 * 1D AS area"
    )
    df = farms_df.withColumn("harvest", expr("area + if(crop = 2, 10, 0)"))
    scaler = fit_scaler(df, Encoding(["area"], {"crop": 3}))
    model = Forest(trees=4, depth=2).fit_regressor(
        TrainingSet(df, ["seq"], scaler, "harvest")
    )
    assert model.predict(df, "guess").where("guess = harvest").count() == 120_000
