"""Queries that train, evaluate and apply the crop classifier."""

from pyspark.sql import DataFrame, SparkSession

from tilth.jobs.crop_recommender import (
    CropTrainingRun,
    build_crop_recommender,
    recommend_crops,
    split_and_train,
    train_crop_model,
    train_from_soil_table,
    write_training_sets,
)
from tilth.jobs.soil_preparation import prepare_samples
from tilth.ml.baselines import predict_nearest_centroid
from tilth.ml.crops import PREDICTED_LABEL
from tilth.ml.importance import compute_permutation_importance
from tilth.ml.metrics import class_counts, classification_report, confusion_counts
from tilth.operators.cleaning import drop_incomplete
from tilth.records import SOIL_MEASURES, to_ddl
from tilth.sources.datasets import load, get_table_path
from tilth.sources.tables import open_table
from tilth.streaming.scoring import CROP_PREDICTIONS_TABLE, score_soil_feed
from tilth.streaming.soil import ingest_soil
from tilth.workspace import self_contained, make_work_path

SAMPLES_TABLE = "soil_samples"


def _run_crop_trial(spark: SparkSession, data_dir: str) -> CropTrainingRun:
    return split_and_train(
        prepare_samples(load(spark, data_dir, SAMPLES_TABLE)).survivors, ["seq"]
    )


def soil_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training and test sets with encoded labels and standardised features."""
    output_dir = make_work_path(spark, "training-sets")
    version_dir = write_training_sets(
        spark, get_table_path(data_dir, SAMPLES_TABLE), output_dir
    )
    scaled_fields = {f"z_{name}": "double" for name in SOIL_MEASURES}
    fields = {
        "seq": "bigint",
        "split": "string",
        "label_code": "bigint",
        **scaled_fields,
    }
    return (
        spark.read.schema(to_ddl(fields))
        .parquet(f"{version_dir}/training_sets")
        .select(*fields)
    )


@self_contained
def crop_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and predict a crop for every prepared sample."""
    return (
        _run_crop_trial(spark, data_dir)
        .predictions()
        .select("seq", "split", "label", PREDICTED_LABEL)
    )


@self_contained
def crop_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the classifier's accuracy, precision, recall and F1 on held-out samples."""
    return classification_report(
        class_counts(_run_crop_trial(spark, data_dir).confusion())
    )


@self_contained
def crop_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's confusion matrix counts on held-out samples."""
    return _run_crop_trial(spark, data_dir).confusion()


@self_contained
def crop_measure_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance: the drop in test accuracy when each feature is permuted."""
    training_run = _run_crop_trial(spark, data_dir)
    return compute_permutation_importance(training_run.model, training_run.test)


def crop_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest-centroid classification report, the baseline for the random forest."""
    predictions_df = predict_nearest_centroid(
        drop_incomplete(load(spark, data_dir, SAMPLES_TABLE))
    )
    confusion_df = confusion_counts(predictions_df, "label", PREDICTED_LABEL)
    return classification_report(class_counts(confusion_df))


def crop_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier from the laboratory files and return its test counts per crop."""
    source_path = get_table_path(data_dir, "soil_file_lines")
    output_dir = make_work_path(spark, "crop-recommender")
    return spark.read.parquet(
        f"{build_crop_recommender(spark, source_path, output_dir)}/labels"
    )


def crop_model_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the soil feed, train on the stored table and return the test counts per crop."""
    work_dir = make_work_path(spark, "crop-model")
    source_path = get_table_path(data_dir, "soil_messages")
    ingest_soil(spark, source_path, f"{work_dir}/soil", f"{work_dir}/checkpoint").wait()
    version_dir = train_from_soil_table(spark, f"{work_dir}/soil", f"{work_dir}/trial")
    return spark.read.parquet(f"{version_dir}/labels").select(
        "label", "samples", "support", "correct"
    )


def crop_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a crop for every unlabelled plot using a saved and reloaded classifier."""
    work_dir = make_work_path(spark, "crop-scoring")
    model_path = train_crop_model(
        spark, get_table_path(data_dir, SAMPLES_TABLE), f"{work_dir}/model"
    )
    version_dir = recommend_crops(
        spark, get_table_path(data_dir, "plot_samples"), model_path, f"{work_dir}/crops"
    )
    return spark.read.parquet(f"{version_dir}/recommendations")


def crop_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a crop for each complete line of the soil feed using a saved classifier."""
    work_dir = make_work_path(spark, "crop-scoring")
    model_path = train_crop_model(
        spark, get_table_path(data_dir, SAMPLES_TABLE), f"{work_dir}/model"
    )
    source_path = get_table_path(data_dir, "soil_messages")
    score_soil_feed(
        spark,
        source_path,
        model_path,
        f"{work_dir}/predictions",
        f"{work_dir}/checkpoint",
    ).wait()
    return open_table(spark, f"{work_dir}/predictions", CROP_PREDICTIONS_TABLE).read()
