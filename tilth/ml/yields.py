"""Training and evaluation of yield prediction models for farm records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from tilth.ml.boosting import BoostedModel
from tilth.ml.forests import ForestModel
from tilth.ml.least_squares import LinearModel, fit_least_squares
from tilth.ml.metrics import compute_regression_metrics
from tilth.ml.scaling import Scaler, fit_scaler
from tilth.ml.trees import Boosting, Forest, TrainingSet, TreeModel, fit_boosters
from tilth.operators.cleaning import drop_incomplete
from tilth.operators.encoding import Encoding, fit_encoding, replace_with_codes
from tilth.operators.sampling import SplitTable, train_test_split
from tilth.records import FARM_LAYOUT, FARM_CATEGORIES, FARM_MEASURES, YIELD_COLUMN
from tilth.workspace import run_in_parallel, materialize, repartition_if_needed, stored

PREDICTED_YIELD = "predicted_yield"
MEASURE_FEATURES = [name for name in FARM_MEASURES if name != YIELD_COLUMN]


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares with an intercept and no regularisation."""


Learner = LeastSquares | Forest | Boosting
YieldModel = LinearModel | TreeModel | ForestModel | BoostedModel

# Lower learning rates need more boosting rounds to reduce the first tree's residuals.
BOOSTED_MODELS = {
    "boosted_fast": Boosting(0.3, trees=40, depth=4),
    "boosted_medium": Boosting(0.1, trees=60, depth=4),
    "boosted_slow": Boosting(0.03, trees=120, depth=4),
}
STANDARD_MODELS = {"linear": LeastSquares(), "forest": Forest(), **BOOSTED_MODELS}

# Each tree level costs a pass over the data, so these longer runs use shallow trees.
FULL_LENGTH_MODELS = {
    "boosted_fast": Boosting(0.3, trees=100, depth=3),
    "boosted_medium": Boosting(0.1, trees=100, depth=3),
    "boosted_slow": Boosting(0.03, trees=1000, depth=2),
}

# Typical single-machine ensemble sizes. These take thousands of passes over the data.
THOROUGH_MODELS = {
    "linear": LeastSquares(),
    "forest": Forest(depth=14),
    "boosted_fast": Boosting(0.3, trees=100, depth=6),
    "boosted_medium": Boosting(0.1, trees=100, depth=5),
    "boosted_slow": Boosting(0.03, trees=1000, depth=6),
}

_CURVE_POINT_SCHEMA = pa.schema(
    {
        "model": pa.string(),
        "round_no": pa.int32(),
        **dict.fromkeys(["train_rows", "test_rows"], pa.int64()),
        **dict.fromkeys(["train_mse", "test_mse"], pa.float64()),
    }
)


def encode_farms(
    df: DataFrame,
    measures: Sequence[str],
    use_farm_code: bool = True,
    tallies: DataFrame | None = None,
) -> tuple[DataFrame, Encoding]:
    """Return the encoded records and their feature encoding: measures, farm code and categories.

    Disable ``use_farm_code`` for models that must generalise to unseen farms. Pass ``tallies``,
    the records pre-aggregated by category, to avoid a scan.
    """
    if not use_farm_code:
        encoding = fit_encoding(df, measures, FARM_CATEGORIES, tallies)
        return encoding.coded(df), encoding
    jobs = [
        partial(replace_with_codes, df, "farm_id"),
        partial(fit_encoding, df, [*measures, "farm_id"], FARM_CATEGORIES, tallies),
    ]
    farm_encoded_df, encoding = run_in_parallel(df.sparkSession, jobs)
    return encoding.coded(farm_encoded_df), encoding


def filter_usable_records(df: DataFrame) -> DataFrame:
    """Keep records usable for training: no null strings, and all five measures finite."""
    return drop_incomplete(df, FARM_LAYOUT.names)


def fit_linear_yield(df: DataFrame, use_farm_code: bool = True) -> LinearModel:
    """Fit a least squares yield model on all usable records."""
    encoded_df, encoding = encode_farms(
        filter_usable_records(df), MEASURE_FEATURES, use_farm_code
    )
    with stored(encoded_df) as train_df:
        return fit_least_squares(train_df, encoding, YIELD_COLUMN)


@dataclass(frozen=True)
class YieldData(SplitTable):
    """Encoded usable records with a train/test ``split``. Test rows are never used for fitting."""

    encoding: Encoding

    @cached_property
    def _scaler(self) -> Scaler:
        return fit_scaler(self.train, self.encoding)

    def scaled_features(self) -> DataFrame:
        """Return the records with ``features`` standardised using training set statistics."""
        return self.rows.withColumn("features", self._scaler.array())

    def fit(self, learners: Mapping[str, Learner]) -> dict[str, YieldModel]:
        """Fit models in parallel, sharing cached data per tree type and passes across boosters."""
        has_trees = not all(
            isinstance(learner, LeastSquares) for learner in learners.values()
        )
        training_set = None
        if has_trees and self._scaler.rows:
            training_set = TrainingSet(self.train, ["seq"], self._scaler, YIELD_COLUMN)

        def fit_group(names: list[str]) -> list[YieldModel]:
            group = [learners[name] for name in names]
            # Trees cannot be fitted on empty data; fall back to least squares, which predicts null.
            if isinstance(group[0], LeastSquares) or training_set is None:
                return [
                    fit_least_squares(self.train, self.encoding, YIELD_COLUMN)
                ] * len(group)
            if isinstance(group[0], Boosting):
                return fit_boosters(group, training_set)
            return [learner.fit_regressor(training_set) for learner in group]

        booster_names = [
            name for name, learner in learners.items() if isinstance(learner, Boosting)
        ]
        groups = [[name] for name in learners if name not in booster_names]
        if booster_names:
            groups.append(booster_names)
        results = run_in_parallel(
            self.rows.sparkSession, [partial(fit_group, names) for names in groups]
        )
        models = dict(zip(chain(*groups), chain(*results)))
        return {name: models[name] for name in learners}

    def boosting_curves(self, learners: Mapping[str, Boosting]) -> DataFrame:
        """Return full train and test MSE per model and round. Round 0 predicts the training mean."""
        splits, points = (self.train, self.test), []
        if self._scaler.rows:
            residual = col(YIELD_COLUMN) - self.train.agg(avg(YIELD_COLUMN)).first()[0]
            agg_exprs = count("*"), avg(residual * residual)
            row_counts, baseline_mse = zip(
                *(df.agg(*agg_exprs).first() for df in splits)
            )
            for name, model in self.fit(learners).items():
                curves = [
                    model.errors_by_round(repartition_if_needed(df), YIELD_COLUMN)
                    for df in splits
                ]
                round_errors = [baseline_mse, *zip(*curves)]
                points += [
                    (name, i, *row_counts, *errors)
                    for i, errors in enumerate(round_errors)
                ]
        records = [dict(zip(_CURVE_POINT_SCHEMA.names, point)) for point in points]
        return self.rows.sparkSession.createDataFrame(
            pa.Table.from_pylist(records, _CURVE_POINT_SCHEMA)
        )

    def compare(self, models: Mapping[str, YieldModel]) -> DataFrame:
        """Evaluate each model on the full test set, with the training mean as the baseline."""
        train_count, train_mean = self.train.agg(count("*"), avg(YIELD_COLUMN)).first()
        baseline = lit(train_mean).cast("double")
        metrics_df = compute_regression_metrics(
            predict_yields(models, self.test), YIELD_COLUMN, list(models), baseline
        )
        return metrics_df.select(
            "model",
            lit(train_count).cast("bigint").alias("train_rows"),
            col("records").alias("test_rows"),
            *("mse", "r2", "baseline_mse", "is_best"),
        )


def prepare_yield_data(df: DataFrame, use_farm_code: bool = True) -> YieldData:
    """Encode usable farm records, materialise them for reuse, and split into train and test."""
    encoded_df, encoding = encode_farms(
        filter_usable_records(df), MEASURE_FEATURES, use_farm_code
    )
    return YieldData(train_test_split(materialize(encoded_df), ["seq"]), encoding)


def predict_yields(models: Mapping[str, YieldModel], df: DataFrame) -> DataFrame:
    """Add a prediction column named after each model to a scan of encoded records."""
    if not all(isinstance(model, LinearModel) for model in models.values()):
        df = repartition_if_needed(df)
    for name, model in models.items():
        df = model.predict(df, name)
    return df
