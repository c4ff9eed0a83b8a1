"""Streaming jobs that score a feed with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from tilth.ml.crops import CropModel
from tilth.ml.least_squares import LinearModel
from tilth.ml.store import resolve_latest_version
from tilth.ml.yields import PREDICTED_YIELD
from tilth.operators.cleaning import drop_incomplete
from tilth.operators.validation import filter_accepted_farm_lines, is_valid_soil
from tilth.records import FARM_LAYOUT, LINE_POSITION_FIELDS, SOIL_LAYOUT, SOIL_MEASURES
from tilth.sources.schemas import make_line_table_spec
from tilth.sources.tables import ensure_table
from tilth.streaming.farm import read_farm_stream
from tilth.streaming.runner import StreamOutput, RunningJob, with_transform, start
from tilth.streaming.soil import read_soil_stream
from tilth.workspace import repartition_if_needed

YIELD_PREDICTIONS_TABLE = make_line_table_spec(
    farm_id="string", yield_tons="double", predicted_yield="double"
)
CROP_PREDICTIONS_TABLE = make_line_table_spec(label="string", predicted_label="string")


def score_farm_feed(
    spark: SparkSession,
    source: str,
    model: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Append the reported and predicted yield of each accepted farm line to a table."""
    regressor = LinearModel.load(spark, resolve_latest_version(spark, model))

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return regressor.predict(
            regressor.scaler.encoding.coded(batch_df), PREDICTED_YIELD
        )

    lines = filter_accepted_farm_lines(read_farm_stream(spark, source)).select(
        *LINE_POSITION_FIELDS, *FARM_LAYOUT.names
    )
    sink = with_transform(
        score_batch, ensure_table(spark, table, YIELD_PREDICTIONS_TABLE).write
    )
    output = StreamOutput("yield_predictions", lines, [sink])
    return start([output], checkpoint, every)


def score_soil_feed(
    spark: SparkSession,
    source: str,
    model: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Append the recommended crop for each valid soil line with all seven measures to a table."""
    lines = drop_incomplete(
        read_soil_stream(spark, source).where(is_valid_soil()), SOIL_MEASURES
    )
    classifier = CropModel.load(spark, resolve_latest_version(spark, model))
    predictions_table = ensure_table(spark, table, CROP_PREDICTIONS_TABLE)
    sink = with_transform(
        lambda batch_df: classifier.predict(repartition_if_needed(batch_df)),
        predictions_table.write,
    )
    output = StreamOutput(
        "crop_predictions",
        lines.select(*LINE_POSITION_FIELDS, *SOIL_LAYOUT.names),
        [sink],
    )
    return start([output], checkpoint, every)
