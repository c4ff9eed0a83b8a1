"""Random forests and gradient-boosted trees, each trained on the full training set."""

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tilth.ml.binning import Binning, fit_binning
from tilth.ml.boosting import BoostedModel, BoostingParams, fit_boosted_ensembles
from tilth.ml.forests import ForestModel, build_bagged_blocks, grow_forest
from tilth.ml.scaling import Scaler
from tilth.operators.sampling import SEED
from tilth.workspace import pin

MAX_TASK_ROWS = 1_000_000

# Boosting makes many short passes, so use one task per core while rows per task stay in this range.
MIN_BINNED_TASK_ROWS = 250_000
MAX_BINNED_TASK_ROWS = 20_000_000

# Above this row count, regression forests train on histograms, which is much cheaper per row.
MAX_MLLIB_FOREST_ROWS = 100_000

_MLLIB_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_target",
    "predictionCol": "_prediction",
    "seed": SEED,
}


def _examples(rows: DataFrame, scaler: Scaler, target: str) -> DataFrame:
    features = scaler.vector().alias("_features")
    return rows.select(features, col(target).cast("double").alias("_target"))


class TrainingSet:
    """Complete, encoded training rows, cached on first use in each format the models need.

    Sampling depends on row position. Partitioning and sorting by the unique ``key`` makes the
    model independent of the input layout and keeps samples deterministic across task retries.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], scaler: Scaler, target: str
    ):
        self.rows = rows
        self.key = key
        self.scaler = scaler
        self.target = target
        # Each task sends split statistics for every tree node, so more tasks are not always faster.
        self._tasks = math.ceil(
            max(math.sqrt(scaler.rows) / 50, scaler.rows / MAX_TASK_ROWS)
        )
        self._examples = self._binning = self._binned = None
        self._lock = threading.RLock()

    def _placed(self, num_tasks: int) -> DataFrame:
        return self.rows.repartition(num_tasks, *self.key).sortWithinPartitions(
            *self.key
        )

    @property
    def examples(self) -> DataFrame:
        """Labelled feature vectors for MLlib's random forests."""
        with self._lock:
            if self._examples is None:
                self._examples = pin(
                    _examples(self._placed(self._tasks), self.scaler, self.target)
                )
            return self._examples

    @property
    def binning(self) -> Binning:
        """The feature binning, fitted on first access."""
        with self._lock:
            if self._binning is None:
                self._binning = fit_binning(self._placed(self._tasks), self.scaler)
            return self._binning

    @property
    def binned(self) -> tuple[DataFrame, Binning]:
        """Blocks of binned rows for boosting, and the binning that produced them."""
        num_rows = self.scaler.rows
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = math.ceil(
            max(
                min(num_cores, num_rows / MIN_BINNED_TASK_ROWS),
                num_rows / MAX_BINNED_TASK_ROWS,
            )
        )
        with self._lock:
            if self._binned is None:
                binning = self.binning
                self._binned = (
                    pin(binning.blocks(self._placed(num_tasks), self.target)),
                    binning,
                )
            return self._binned

    def bagged(self, trees: int) -> DataFrame:
        """Return binned blocks with the same bootstrap samples MLlib draws from ``examples``."""
        return build_bagged_blocks(
            self._placed(self._tasks), self.binning, self.target, trees
        )

    def target_range(self) -> tuple[float, float]:
        target = col(self.target).cast("double")
        return tuple(self.rows.agg(F.min(target), F.max(target)).first())


@dataclass(frozen=True)
class TreeModel:
    """An MLlib ensemble and its feature scaler. Predictions are clipped to ``limits``."""

    scaler: Scaler
    ensemble: Model
    limits: tuple[float, float] = (-math.inf, math.inf)

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the predicted value or majority-vote class code to complete, encoded rows."""
        scored_df = self.ensemble.transform(
            rows.withColumn("_features", self.scaler.vector())
        )
        lower_bound, upper_bound = map(lit, self.limits)
        prediction = least(greatest("_prediction", lower_bound), upper_bound)
        return scored_df.select(*rows.columns, prediction.alias(output))


@dataclass(frozen=True)
class Forest:
    """A random forest learner. Each tree level takes at least one pass over the training data."""

    trees: int = 100
    depth: int = 8

    def _settings(self) -> dict:
        return {
            "numTrees": self.trees,
            "maxDepth": self.depth,
            "cacheNodeIds": True,
            **_MLLIB_PARAMS,
        }

    def fit_regressor(self, training_set: TrainingSet) -> TreeModel | ForestModel:
        """Fit a regression forest that considers all features at each split."""
        # Predictions average the training targets, so clipping only corrects rounding error.
        limits = training_set.target_range()
        if training_set.scaler.rows > MAX_MLLIB_FOREST_ROWS:
            binning = training_set.binning
            blocks_df = training_set.bagged(self.trees)
            fitted_trees = grow_forest(blocks_df, binning, self.trees, self.depth)
            return ForestModel(binning, fitted_trees, limits)
        forest = RandomForestRegressor(featureSubsetStrategy="all", **self._settings())
        return TreeModel(training_set.scaler, forest.fit(training_set.examples), limits)

    def fit_classifier(self, training_set: TrainingSet, num_classes: int) -> TreeModel:
        """Fit a classification forest that considers sqrt(feature count) features at each split."""
        disabled_outputs = {"rawPredictionCol": "", "probabilityCol": ""}
        forest = RandomForestClassifier(
            featureSubsetStrategy="sqrt", **disabled_outputs, **self._settings()
        )
        # Setting the class count avoids a scan and MLlib's limit of 100 inferred classes.
        # Use at least 3: a binary model references the session and cannot be serialised for tasks.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(num_classes, 3)}
        }
        examples_df = training_set.examples.withMetadata("_target", label_metadata)
        return TreeModel(training_set.scaler, forest.fit(examples_df))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error loss, trained in up to ``trees * depth`` passes.

    As in MLlib, the first tree has weight 1 and the learning rate applies to subsequent trees.
    Leaves are not regularised, so ``min_leaf_rows`` stops the first tree overfitting single rows.
    """

    learning_rate: float
    trees: int
    depth: int
    min_leaf_rows: int = 20

    @property
    def recipe(self) -> BoostingParams:
        tree_weights = [self.learning_rate if i else 1 for i in range(self.trees)]
        return BoostingParams(tree_weights, self.depth, self.min_leaf_rows)

    def fit_regressor(self, training_set: TrainingSet) -> BoostedModel:
        return fit_boosters([self], training_set)[0]


def fit_boosters(
    learners: Sequence[Boosting], training_set: TrainingSet
) -> list[BoostedModel]:
    """Fit boosted models in shared passes, with the same results as fitting them separately."""
    return fit_boosted_ensembles(
        *training_set.binned, [learner.recipe for learner in learners]
    )
