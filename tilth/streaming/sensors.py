"""Streaming jobs that publish and ingest sensor readings as JSON messages."""

from pyspark.sql import DataFrame, SparkSession

from tilth.functions.time import truncate_to_hour
from tilth.operators.parsing import parse_sensor_messages, to_sensor_messages
from tilth.operators.profile import MOMENTS, summarize
from tilth.operators.validation import accepted, check_sensor_messages, rejected
from tilth.records import SENSOR_FIELDS, SENSOR_MEASURES
from tilth.sources.schemas import (
    REJECTED_SENSOR_MESSAGES_TABLE,
    SENSOR_TABLE,
    TableSpec,
)
from tilth.sources.tables import ensure_table
from tilth.sources.topics import open_topic, stream_parquet
from tilth.streaming.runner import StreamOutput, RunningJob, with_transform, start

# An hour's value_count increases monotonically, so it serves as the row version.
HOURLY_TABLE = TableSpec(
    {
        "hour_start": "timestamp_ntz",
        "measure": "string",
        **dict.fromkeys(MOMENTS, "double"),
        "value_count": "bigint",
    },
    key=["hour_start", "measure"],
    version=["value_count"],
)


def sensor_messages(spark: SparkSession, source: str) -> DataFrame:
    """Return a stream of parsed sensor messages, with a rejection ``reason`` for invalid ones."""
    return check_sensor_messages(
        parse_sensor_messages(open_topic(source).stream(spark))
    )


def publish_readings(
    spark: SparkSession,
    readings: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Stream sensor readings from Parquet to a topic or folder as JSON messages."""
    messages_df = to_sensor_messages(stream_parquet(spark, readings, SENSOR_FIELDS))
    output = StreamOutput("sensor_messages", messages_df, [open_topic(target).send])
    return start([output], checkpoint, every)


def ingest_sensors(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    quarantine: str,
    every: str | None = None,
) -> RunningJob:
    """Append readings from JSON sensor messages to a table and quarantine invalid messages."""
    sinks = [
        with_transform(accepted, ensure_table(spark, table, SENSOR_TABLE).write),
        with_transform(
            rejected,
            ensure_table(spark, quarantine, REJECTED_SENSOR_MESSAGES_TABLE).write,
        ),
    ]
    return start(
        [StreamOutput("sensor_rows", sensor_messages(spark, source), sinks)],
        checkpoint,
        every,
    )


def summarize_sensor_hours(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Maintain hourly statistics per measure, upserting only the hours affected by each batch.

    There is no watermark, so late readings are never dropped. State remains small because it
    holds one row per hour, regardless of message volume.
    """
    readings_df = accepted(sensor_messages(spark, source)).withColumn(
        "hour_start", truncate_to_hour("ts")
    )
    stats_df = summarize(readings_df, SENSOR_MEASURES, by=["hour_start"]).where(
        "value_count > 0"
    )
    sink = ensure_table(spark, table, HOURLY_TABLE).write
    return start(
        [StreamOutput("sensor_hours", stats_df, [sink], "update")], checkpoint, every
    )
