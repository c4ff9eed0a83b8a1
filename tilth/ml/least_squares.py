"""Ordinary least squares that stays exact with collinear features.

One-hot features are often collinear: a crop grown in only one season duplicates that season's
column. MLlib then falls back to a solver whose weights are neither precise nor unique. Conjugate
gradient initialised at zero stays in the span of the data, so it finds the minimum-norm solution.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tilth.functions.sql import double_array, double_literal, quoted
from tilth.ml.scaling import Scaler, fit_scaler
from tilth.ml.store import read_model_json, write_model_json
from tilth.operators.encoding import Encoding
from tilth.operators.lookups import Lookup
from tilth.operators.moments import Moments
from tilth.workspace import run_in_parallel

# On the correlation scale, a residual below this is treated as rounding error, as is a search
# direction with less than this fraction of a single feature's variance.
TOLERANCE = 1e-13

# In exact arithmetic, one iteration per feature would be enough.
MAX_STEPS_PER_FEATURE = 20

LinearMap = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinearModel:
    """A linear model over standardised features. ``intercept`` is None without training rows."""

    scaler: Scaler
    intercept: float | None
    weights: np.ndarray

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add a prediction column to encoded rows. The prediction is null if any feature is."""
        encoding = self.scaler.encoding
        terms = [double_literal(self.intercept)]
        for name, weight in zip(encoding.measures, self.weights):
            terms.append(f"{double_literal(weight)} * {self.scaler.measure(name)}")
        for column in encoding.sizes:
            terms.append(f"{double_array(self._effects(column))}[{quoted(column)}]")
        return df.withColumn(output, expr(" + ".join(terms)))

    def _effects(self, column: str) -> np.ndarray:
        """Return a categorical column's total contribution to the prediction, indexed by code."""
        off_values, on_values = self.scaler.levels(column)
        weights = self.weights[self.scaler.encoding.places[column]]
        return weights @ off_values + np.append(0, weights * (on_values - off_values))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return a (``term``, ``weight``) row for each feature and the intercept."""
        weight_expr = f"{double_array(self.weights)}[place] AS weight"
        features = self.scaler.encoding.features(spark).selectExpr(
            "name AS term", weight_expr
        )
        intercept = spark.sql(f"SELECT 'intercept', {double_literal(self.intercept)}")
        return features.union(intercept).where(lit(self.scaler.rows > 0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights along with the scaler and category encoding."""
        self.scaler.save(spark, f"{path}/scaler")
        coefficients = {"intercept": self.intercept, "weights": self.weights.tolist()}
        write_model_json(spark, f"{path}/weights", coefficients)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        scaler = Scaler.load(spark, f"{path}/scaler")
        coefficients = read_model_json(spark, f"{path}/weights")
        return cls(scaler, coefficients["intercept"], np.array(coefficients["weights"]))


def _build_matvec(matrix: DataFrame) -> LinearMap:
    """Build a matrix-vector product function from sparse (``x``, ``y``, ``product``) entries.

    A matrix measured to be small is collected to the driver once. A larger one stays distributed,
    and each multiplication runs as a join.
    """
    entries = Lookup(matrix, ["y"])
    if entries.is_small:
        x, y, products = (
            column.to_numpy() for column in entries.table.toArrow().columns
        )
        return lambda vector: np.bincount(x, products * vector[y], len(vector))

    def multiply_via_join(vector: np.ndarray) -> np.ndarray:
        factors = pa.table(
            {"y": np.arange(len(vector), dtype=np.int32), "factor": vector}
        )
        terms = Lookup(matrix.sparkSession.createDataFrame(factors), ["y"]).attach(
            entries.table
        )
        sums = terms.groupBy("x").agg(expr("sum(product * factor)")).toArrow()
        return np.bincount(*(column.to_numpy() for column in sums.columns), len(vector))

    return multiply_via_join


def _solve_conjugate_gradient(matvec: LinearMap, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of a consistent system with a correlation matrix."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(MAX_STEPS_PER_FEATURE * len(rhs)):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= TOLERANCE**2:
            return solution
        product = matvec(direction)
        if (curvature := direction @ product) <= TOLERANCE * (direction @ direction):
            return solution
        solution = solution + residual_norm_sq / curvature * direction
        residual = residual - residual_norm_sq / curvature * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    raise ArithmeticError("least squares did not converge")


def fit_least_squares(df: DataFrame, encoding: Encoding, target: str) -> LinearModel:
    """Fit a minimum-norm least squares model of ``target`` on complete, encoded rows."""
    joint_encoding = replace(encoding, measures=[target, *encoding.measures])
    steps = [
        partial(fit_scaler, df, joint_encoding),
        partial(Moments, df, joint_encoding),
    ]
    joint_scaler, moments = run_in_parallel(df.sparkSession, steps)
    scaler = Scaler(
        encoding, joint_scaler.centres[1:], joint_scaler.scales[1:], joint_scaler.rows
    )
    if not joint_scaler.rows:
        return LinearModel(scaler, None, np.zeros(encoding.width))

    # In the Gram matrix, numeric columns are centred and scaled but one-hot columns are neither.
    num_numeric = len(moments.factors)
    gram_matvec = _build_matvec(moments.products())
    scales = np.append(
        joint_scaler.scales[:num_numeric] * moments.factors,
        joint_scaler.scales[num_numeric:],
    )
    means = (
        np.append(np.zeros(num_numeric), joint_scaler.centres[num_numeric:]) / scales
    )

    def apply_correlation_matrix(vector: np.ndarray) -> np.ndarray:
        return gram_matvec(vector / scales) / scales / joint_scaler.rows - means * (
            means @ vector
        )

    target_correlations = apply_correlation_matrix(
        np.append(1, np.zeros(encoding.width))
    )[1:]
    weights = _solve_conjugate_gradient(
        lambda vector: apply_correlation_matrix(np.append(0, vector))[1:],
        target_correlations,
    )
    return LinearModel(
        scaler, float(joint_scaler.centres[0]), weights * joint_scaler.scales[0]
    )
