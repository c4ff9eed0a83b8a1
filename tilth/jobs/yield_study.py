"""Jobs that compare yield models and train the model used to score the farm feed."""

from pyspark.sql import SparkSession

from tilth.jobs.farm_analysis import read_farm_records
from tilth.ml.store import publish_model
from tilth.ml.yields import (
    STANDARD_MODELS,
    THOROUGH_MODELS,
    fit_linear_yield,
    prepare_yield_data,
)
from tilth.sources.reports import publish_report
from tilth.workspace import batch_job


@batch_job()
def study_yield(
    spark: SparkSession,
    table: str,
    output: str,
    thorough: bool = False,
    without_farm_code: bool = False,
) -> str:
    """Train five yield models on one split of a stored farm table and publish their ``scores``.

    The best model is selected on the test set, so its score is slightly optimistic. ``thorough``
    trains much larger ensembles.
    """
    data = prepare_yield_data(read_farm_records(spark, table), not without_farm_code)
    models = data.fit(THOROUGH_MODELS if thorough else STANDARD_MODELS)
    return publish_report(spark, output, {"scores": data.compare(models).write.parquet})


@batch_job()
def train_yield_model(spark: SparkSession, table: str, model: str) -> str:
    """Fit a least-squares model on a stored farm table and save it with its categories.

    The farm ID is excluded from the features, so the model can also score unseen farms.
    """
    fitted_model = fit_linear_yield(
        read_farm_records(spark, table), use_farm_code=False
    )
    return publish_model(spark, fitted_model, model)
