"""Baseline predictors for benchmarking trained models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, least, lit, stddev_pop

from tilth.functions.sql import double_array, double_literal, string_array_literal
from tilth.ml.crops import PREDICTED_LABEL
from tilth.operators.aggregates import to_partial_aggregates, totals_by
from tilth.operators.lookups import Lookup
from tilth.records import SOIL_MEASURES, YIELD_COLUMN
from tilth.workspace import materialize

YIELD_BASELINES = ["overall_mean", "crop_mean", "crop_rate"]

# Number of class centroids sent to tasks per batch. Each extra batch needs another scan.
MEANS_PER_SCAN = 1024

_NEAREST_SCHEMA = "struct<distance double, label string>"


def predict_baseline_yields(records: DataFrame) -> DataFrame:
    """Return the actual yield and three baseline predictions for each complete farm record.

    The baselines are the overall mean, the per-crop mean, and the record's area multiplied by
    its crop's yield per acre.
    """
    measures = [YIELD_COLUMN, "farm_area_acres"]
    totals = totals_by(
        to_partial_aggregates(records, measures), ["crop_type"], measures
    )
    crop_lookup = Lookup(
        totals.toDF("crop_type", "records", "crop_yield", "crop_area"), ["crop_type"]
    )
    overall_mean = crop_lookup.table.agg(
        F.sum("crop_yield") / F.sum("records")
    ).scalar()
    return crop_lookup.attach(records.select("crop_type", *measures)).select(
        YIELD_COLUMN,
        overall_mean.alias("overall_mean"),
        expr("crop_yield / records AS crop_mean"),
        expr(
            "farm_area_acres * nvl(try_divide(crop_yield, crop_area), 0) AS crop_rate"
        ),
    )


def predict_nearest_centroid(samples: DataFrame) -> DataFrame:
    """Add the label of the nearest class centroid to complete samples as ``predicted_label``.

    Distances are Euclidean, with each feature scaled by its population standard deviation.
    Ties go to the first label in sort order.
    """
    stddevs = samples.agg(*map(stddev_pop, SOIL_MEASURES)).first()
    scales = [stddev or 1.0 for stddev in stddevs]
    centroids = samples.groupBy("label").agg(
        array(*map(avg, SOIL_MEASURES)).alias("centre")
    )

    scored = samples.withColumn("_nearest", lit(None).cast(_NEAREST_SCHEMA))
    while batch := centroids.orderBy("label").take(MEANS_PER_SCAN):
        scored = scored.withColumn(
            "_nearest", least("_nearest", _find_nearest_centroid(batch, scales))
        )
        if len(batch) < MEANS_PER_SCAN:
            break
        scored = materialize(scored)
        centroids = centroids.where(col("label") > batch[-1].label)
    return scored.select(*samples.columns, col("_nearest.label").alias(PREDICTED_LABEL))


def _find_nearest_centroid(centroids: Sequence[Row], scales: Sequence[float]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``label``."""
    terms = []
    for name, scale, centres in zip(
        SOIL_MEASURES, scales, zip(*(row.centre for row in centroids))
    ):
        terms.append(
            f"pow(({name} - {double_array(centres)}[_at]) / {double_literal(scale)}, 2)"
        )
    labels = string_array_literal(row.label for row in centroids)
    candidate = f"struct({' + '.join(terms)} AS distance, _label AS label)"
    return expr(f"array_min(transform({labels}, (_label, _at) -> {candidate}))")
