"""Queries that encode farm records and predict their yield."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tilth.jobs.farm_report import write_encoded_farms
from tilth.jobs.yield_study import study_yield, train_yield_model
from tilth.ml.baselines import YIELD_BASELINES, predict_baseline_yields
from tilth.ml.metrics import compute_regression_metrics
from tilth.ml.yields import (
    BOOSTED_MODELS,
    FULL_LENGTH_MODELS,
    PREDICTED_YIELD,
    STANDARD_MODELS,
    Learner,
    fit_linear_yield,
    predict_yields,
    prepare_yield_data,
    filter_usable_records,
)
from tilth.operators.encoding import dense_codes
from tilth.operators.sampling import train_test_split
from tilth.records import YIELD_COLUMN
from tilth.sources.datasets import load, get_table_path
from tilth.sources.tables import open_table
from tilth.streaming.scoring import YIELD_PREDICTIONS_TABLE, score_farm_feed
from tilth.workspace import self_contained, make_work_path

RECORDS_TABLE = "farm_records"


def farm_id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode farm IDs as consecutive integers in sorted order."""
    return dense_codes(load(spark, data_dir, RECORDS_TABLE), "farm_id", "farm_code")


def farm_encoded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded records and a lookup table of indicator names, and return the records."""
    version_path = write_encoded_farms(
        spark, get_table_path(data_dir, RECORDS_TABLE), make_work_path(spark, "encoded")
    )
    return spark.read.parquet(f"{version_path}/records")


def farm_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split with exactly 20% of the records in the test set."""
    return train_test_split(load(spark, data_dir, RECORDS_TABLE).select("seq"), ["seq"])


@self_contained
def farm_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each usable record's features using training set statistics only."""
    dataset = prepare_yield_data(load(spark, data_dir, RECORDS_TABLE))
    return dataset.scaled_features().select("seq", "split", YIELD_COLUMN, "features")


@self_contained
def _build_predictions(
    records: DataFrame, learners: Mapping[str, Learner]
) -> DataFrame:
    dataset = prepare_yield_data(records)
    return predict_yields(dataset.fit(learners), dataset.rows).select(
        "seq", "split", YIELD_COLUMN, *learners
    )


def yield_linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on the training set and score every usable record."""
    learners = {PREDICTED_YIELD: STANDARD_MODELS["linear"]}
    return _build_predictions(load(spark, data_dir, RECORDS_TABLE), learners)


def yield_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and score every usable record."""
    learners = {PREDICTED_YIELD: STANDARD_MODELS["forest"]}
    return _build_predictions(load(spark, data_dir, RECORDS_TABLE), learners)


def yield_boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable record with three boosted models that use different learning rates."""
    return _build_predictions(load(spark, data_dir, RECORDS_TABLE), BOOSTED_MODELS)


@self_contained
def yield_boosting_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration training and test error for the three full-length boosted models."""
    return prepare_yield_data(load(spark, data_dir, RECORDS_TABLE)).boosting_curves(
        FULL_LENGTH_MODELS
    )


def yield_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares yield model's coefficient for each standardized feature."""
    return fit_linear_yield(load(spark, data_dir, RECORDS_TABLE)).terms(spark)


def yield_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for three yield baselines that trained models should outperform."""
    predictions_df = predict_baseline_yields(
        filter_usable_records(load(spark, data_dir, RECORDS_TABLE))
    )
    return compute_regression_metrics(predictions_df, YIELD_COLUMN, YIELD_BASELINES)


def yield_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test scores for five yield models trained on the same split, flagging the best."""
    version_path = study_yield(
        spark,
        get_table_path(data_dir, RECORDS_TABLE),
        make_work_path(spark, "yield-study"),
    )
    return spark.read.parquet(f"{version_path}/scores")


def yield_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the yield for each line of the farm feed using a saved least-squares model."""
    run_dir = make_work_path(spark, "yield-scoring")
    model = train_yield_model(
        spark, get_table_path(data_dir, RECORDS_TABLE), f"{run_dir}/model"
    )
    source_path = get_table_path(data_dir, "farm_messages")
    score_farm_feed(
        spark, source_path, model, f"{run_dir}/predictions", f"{run_dir}/checkpoint"
    ).wait()
    return open_table(spark, f"{run_dir}/predictions", YIELD_PREDICTIONS_TABLE).read()
