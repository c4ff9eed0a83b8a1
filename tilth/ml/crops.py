"""Crop recommendation from a plot's soil and weather measurements."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tilth.ml.scaling import Scaler, fit_scaler
from tilth.ml.trees import Forest, TrainingSet, TreeModel
from tilth.operators.encoding import (
    Encoding,
    apply_codes,
    build_code_lookup,
    dense_codes,
    replace_with_codes,
)
from tilth.operators.lookups import Lookup
from tilth.records import SOIL_LAYOUT, SOIL_MEASURES
from tilth.workspace import run_in_parallel

PREDICTED_LABEL = "predicted_label"
SOIL_FEATURES = Encoding(SOIL_MEASURES)
CROP_FOREST = Forest()


class CropModel:
    """A random forest bundled with its scaler and ``labels``, so inference needs no training data.

    ``forest`` is None if the training set was empty.
    """

    def __init__(
        self,
        scaler: Scaler,
        labels: DataFrame,
        forest: RandomForestClassificationModel | None,
    ):
        self.scaler = scaler
        self.labels = labels
        self.forest = forest
        label_names = labels.selectExpr(
            "double(label_code) _class", "label _crop", "records _records"
        )
        self._names = Lookup(label_names, ["_class"], matches="_records")

    def predict(self, df: DataFrame, output: str = PREDICTED_LABEL) -> DataFrame:
        """Add the predicted crop to rows with seven finite features, or null if untrained."""
        if self.forest is None:
            return df.withColumn(output, lit(None).cast("string"))
        predictions = TreeModel(self.scaler, self.forest).predict(df, "_class")
        return self._names.attach(predictions, "left").select(
            *df.columns, col("_crop").alias(output)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ``scaler``, ``labels`` and ``forest``. The forest uses MLlib's native format."""
        writers = {
            "scaler": partial(self.scaler.save, spark),
            "labels": self.labels.write.parquet,
        }
        if self.forest is not None:
            writers["forest"] = self.forest.save
        run_in_parallel(
            spark, [partial(write, f"{path}/{name}") for name, write in writers.items()]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CropModel":
        """Load a model written by ``save``."""
        scaler = Scaler.load(spark, f"{path}/scaler")
        forest = (
            RandomForestClassificationModel.load(f"{path}/forest")
            if scaler.rows
            else None
        )
        return cls(scaler, spark.read.parquet(f"{path}/labels"), forest)


def build_features(
    samples: DataFrame, scaler: Scaler, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_cols``, ``label_code`` and standardised features prefixed ``z_``."""
    scaled_exprs = [f"{scaler.measure(name)} AS z_{name}" for name in SOIL_MEASURES]
    return replace_with_codes(samples, "label").selectExpr(
        *passthrough_cols, "label AS label_code", *scaled_exprs
    )


def fit_crop_model(samples: DataFrame, forest: Forest = CROP_FOREST) -> CropModel:
    """Train a random forest on all samples, which must be deduplicated and complete."""
    steps = [
        partial(fit_scaler, samples, SOIL_FEATURES),
        partial(dense_codes, samples, "label", "label_code"),
    ]
    scaler, labels = run_in_parallel(samples.sparkSession, steps)
    if not scaler.rows:
        return CropModel(scaler, labels, None)
    encoded = apply_codes(samples, build_code_lookup(labels, "label"))
    model = forest.fit_classifier(
        TrainingSet(encoded, SOIL_LAYOUT.names, scaler, "label"), labels.count()
    )
    return CropModel(scaler, labels, model.ensemble)
