"""Regression and classification metrics computed from prediction DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    transform,
    var_pop,
)

from tilth.functions.numbers import round_for_ranking

# Relative errors below this are floating-point noise, e.g. from averaging identical values.
_ROUNDING_ERROR = 1e-13


def compute_regression_metrics(
    predictions_df: DataFrame,
    target_col: str,
    models: Sequence[str],
    baseline: Column | None = None,
) -> DataFrame:
    """Return ``model``, ``records``, ``mse``, ``r2`` and ``is_best`` for each prediction column.

    All models are evaluated in a single pass, and ties go to the first one listed. For a constant
    target, ``r2`` is 1 for a perfect fit and 0 otherwise. Passing a ``baseline`` prediction adds a
    ``baseline_mse`` column. Empty input produces an empty result.
    """
    actual = col(target_col)

    def mean_squared_error(prediction: Column) -> Column:
        return avg((prediction - actual) * (prediction - actual))

    common_aggs = [count("*").alias("records")]
    if baseline is not None:
        common_aggs.append(mean_squared_error(baseline).alias("baseline_mse"))
    stats_df = predictions_df.agg(
        *common_aggs,
        var_pop(actual).alias("_variance"),
        (avg(actual * actual) * _ROUNDING_ERROR**2).alias("_noise"),
        array(*(mean_squared_error(col(model)) for model in models)).alias("_errors"),
    )
    errors = expr("transform(_errors, error -> if(error <= _noise, 0, error))")
    stats_df = stats_df.where("records > 0").withColumn("_errors", errors)
    rounded_errors = transform("_errors", lambda error: round_for_ranking(error))
    best_index = array_position(rounded_errors, array_min(rounded_errors)) - 1
    metrics_df = stats_df.select(
        "*", posexplode("_errors").alias("_place", "mse")
    ).withColumns(
        {
            "r2": expr("if(_variance > 0, 1 - mse / _variance, double(mse = 0))"),
            "is_best": col("_place").eqNullSafe(best_index),
        }
    )
    result_df = metrics_df.select(get(lit(list(models)), "_place").alias("model"), "*")
    return result_df.drop("_variance", "_noise", "_errors", "_place")


def confusion_counts(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Count the ``samples`` for each observed pair of true and predicted class."""
    return predictions_df.groupBy(label_col, prediction_col).agg(
        count("*").alias("samples")
    )


def class_counts(confusion_df: DataFrame) -> DataFrame:
    """Count actual (``support``), ``predicted`` and ``correct`` samples for each ``label``."""
    stacked_df = confusion_df.toDF("truth", "prediction", "samples").selectExpr(
        """stack(2,
            truth, samples, 0L, if(truth = prediction, samples, 0),
            prediction, 0L, samples, 0L
        ) AS (label, support, predicted, correct)"""
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("support", "predicted", "correct")
    ]
    return stacked_df.where("label IS NOT NULL").groupBy("label").agg(*sum_exprs)


def classification_report(counts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 from ``class_counts``, using 0 on division by zero.

    The result has one row of ``kind`` "class" per label, plus three rows with an empty label: the
    "macro" average, the support-"weighted" average, and "accuracy", which equals weighted recall.
    """
    scores_df = counts.selectExpr(
        "*",
        "nvl(try_divide(correct, predicted), 0) AS p",
        "nvl(try_divide(correct, support), 0) AS r",
        "nvl(try_divide(2 * correct, support + predicted), 0) AS f",
    )
    contributions_df = scores_df.selectExpr(
        """stack(4,
            'class', label, 1L, p, r, f,
            'macro', '', 1L, p, r, f,
            'weighted', '', support, p, r, f,
            'accuracy', '', support, r, r, r
        ) AS (kind, label, weight, precision_score, recall_score, f1_score)""",
        *("support", "predicted", "correct"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("support", "predicted", "correct")
    ]
    avg_exprs = [
        expr(f"sum(weight * {name}) / sum(weight)").alias(name)
        for name in ("precision_score", "recall_score", "f1_score")
    ]
    return contributions_df.groupBy("kind", "label").agg(*sum_exprs, *avg_exprs)
