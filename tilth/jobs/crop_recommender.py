"""Jobs that train, evaluate, save and apply the crop classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tilth.jobs.soil_preparation import (
    read_clean_file_samples,
    prepare_samples,
    prepare_soil,
)
from tilth.ml.crops import (
    CROP_FOREST,
    PREDICTED_LABEL,
    SOIL_FEATURES,
    CropModel,
    build_features,
    fit_crop_model,
)
from tilth.ml.metrics import class_counts, classification_report, confusion_counts
from tilth.ml.scaling import Scaler, fit_scaler
from tilth.ml.store import resolve_latest_version, publish_model
from tilth.ml.trees import Forest
from tilth.operators.cleaning import is_complete
from tilth.operators.encoding import dense_codes
from tilth.operators.sampling import SplitTable, sample_rows, train_test_split
from tilth.operators.validation import parse_complete_soil_samples
from tilth.records import SOIL_LAYOUT, SOIL_MEASURES
from tilth.sources.datasets import read_with_table_schema
from tilth.sources.reports import SectionWriter, make_table_writer, publish_report
from tilth.sources.schemas import SOIL_TABLE
from tilth.sources.tables import open_table
from tilth.workspace import batch_job, pin, repartition_if_needed

RELOAD_CHECK_ROWS = 5


@dataclass(frozen=True)
class CropTrainingRun(SplitTable):
    """Samples with a ``split`` column, and the model fitted on the training set."""

    model: CropModel

    def predictions(self) -> DataFrame:
        """Return all training and test samples with their ``predicted_label``."""
        return self.model.predict(repartition_if_needed(self.rows))

    def confusion(self) -> DataFrame:
        """Count the test ``samples`` for each pair of true and predicted labels."""
        return confusion_counts(
            self.model.predict(repartition_if_needed(self.test)),
            "label",
            PREDICTED_LABEL,
        )

    def sections(self) -> dict[str, SectionWriter]:
        """Return section writers for the ``model``, its ``scores`` and the underlying counts."""
        confusion_df = pin(self.confusion())
        counts_df = class_counts(confusion_df)
        return {
            "model": self._save_and_check,
            "labels": make_table_writer(self._labels, counts_df),
            "scores": make_table_writer(classification_report, counts_df),
            "confusion": confusion_df.write.parquet,
        }

    def _labels(self, test_counts_df: DataFrame) -> DataFrame:
        """Return each label with its code, total ``samples`` and test set counts."""
        labels_df = dense_codes(self.rows, "label", "label_code").join(
            test_counts_df, "label", "left"
        )
        return labels_df.withColumnRenamed("records", "samples").fillna(0)

    def _save_and_check(self, path: str) -> None:
        """Save and reload the model, raising if predictions differ on a sample of test rows."""
        spark = self.rows.sparkSession
        self.model.save(spark, path)
        sample_df = sample_rows(self.test, SOIL_LAYOUT.names, RELOAD_CHECK_ROWS)
        comparison_df = CropModel.load(spark, path).predict(
            self.model.predict(sample_df, "saved"), "loaded"
        )
        if mismatches := [
            row for row in comparison_df.collect() if row.saved != row.loaded
        ]:
            raise RuntimeError(
                f"the model saved in {path} predicts differently: {mismatches}"
            )


def split_and_train(
    inliers_df: DataFrame, key: Sequence[str], forest: Forest = CROP_FOREST
) -> CropTrainingRun:
    """Split prepared samples by their unique ``key`` and fit a model on the training set."""
    splits = SplitTable(train_test_split(inliers_df, key))
    return CropTrainingRun(splits.rows, fit_crop_model(splits.train, forest))


def _write_splits(
    samples: DataFrame, scaler: Scaler, carry: Sequence[str], path: str
) -> None:
    """Write the ``split=train`` and ``split=test`` partitions, each readable on its own."""
    build_features(samples, scaler, [*carry, "split"]).write.partitionBy(
        "split"
    ).parquet(path)


@batch_job()
def build_crop_recommender(
    spark: SparkSession, files: str, output: str, depth: int = CROP_FOREST.depth
) -> str:
    """Train, evaluate and save a classifier from laboratory files, publishing each stage's output.

    The report contains the ``cleaned`` and ``outlier_free`` exports; a ``summary``, ``histograms``
    and ``label_counts``; the ``training_sets``; the test ``scores``; and the ``model``.
    """
    prepared = prepare_soil(read_clean_file_samples(spark, files))
    training_run = split_and_train(
        prepared.survivors, SOIL_LAYOUT.names, Forest(depth=depth)
    )
    sections = {
        **training_run.sections(),
        "summary": make_table_writer(prepared.summary),
        "label_counts": make_table_writer(prepared.label_counts),
        "histograms": make_table_writer(prepared.histograms),
        "training_sets": partial(
            _write_splits, training_run.rows, training_run.model.scaler, []
        ),
        "cleaned_info": make_table_writer(prepared.cleaned_info),
        **prepared.exports(),
    }
    return publish_report(spark, output, sections)


@batch_job()
def train_from_soil_table(
    spark: SparkSession, table: str, output: str, depth: int = CROP_FOREST.depth
) -> str:
    """Train, evaluate and save the classifier using the ingested soil table."""
    raw_df = open_table(spark, table, SOIL_TABLE).read()
    prepared = prepare_soil(parse_complete_soil_samples(raw_df).distinct())
    training_run = split_and_train(
        prepared.survivors, SOIL_LAYOUT.names, Forest(depth=depth)
    )
    return publish_report(spark, output, training_run.sections())


@batch_job()
def write_training_sets(spark: SparkSession, samples: str, output: str) -> str:
    """Publish encoded training and test sets, standardised over all prepared samples."""
    inliers_df = prepare_samples(
        read_with_table_schema(spark, samples, "soil_samples")
    ).survivors
    split_df = train_test_split(inliers_df, ["seq"])
    scaler = fit_scaler(inliers_df, SOIL_FEATURES)
    writer = partial(_write_splits, split_df, scaler, ["seq"])
    return publish_report(spark, output, {"training_sets": writer})


@batch_job()
def train_crop_model(
    spark: SparkSession, samples: str, model: str, depth: int = CROP_FOREST.depth
) -> str:
    """Train the classifier on all prepared samples, for use in production, and save it."""
    inliers_df = prepare_samples(
        read_with_table_schema(spark, samples, "soil_samples")
    ).survivors
    return publish_model(spark, fit_crop_model(inliers_df, Forest(depth=depth)), model)


def recommend_crops(spark: SparkSession, plots: str, model: str, output: str) -> str:
    """Predict a crop for each plot with a saved classifier and publish the ``recommendations``.

    Plots missing any of the seven measures stay in the output with ``scored`` set to false.
    """
    classifier = CropModel.load(spark, resolve_latest_version(spark, model))
    plots_df = repartition_if_needed(
        read_with_table_schema(spark, plots, "plot_samples")
    )
    plots_df = plots_df.withColumn("scored", is_complete(plots_df, SOIL_MEASURES))
    # Fill nulls to score all plots in one scan, then discard the predictions for incomplete plots.
    predictions_df = classifier.predict(plots_df.fillna(0))
    crop = when(col("scored"), col(PREDICTED_LABEL)).alias("recommended_crop")
    recommendations_df = predictions_df.select("seq", "scored", crop)
    return publish_report(
        spark, output, {"recommendations": recommendations_df.write.parquet}
    )
