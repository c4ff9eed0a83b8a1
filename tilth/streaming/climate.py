"""Streaming jobs for the monthly climate grid feed."""

from pyspark.sql import SparkSession

from tilth.operators.parsing import parse_messages, with_row_id
from tilth.operators.profile import summarize
from tilth.records import LONGITUDE_BANDS, CLIMATE_LAYOUT
from tilth.sources.schemas import CLIMATE_TABLE
from tilth.sources.tables import Snapshot, ensure_table
from tilth.sources.topics import open_topic
from tilth.streaming.runner import (
    CONSOLE_ROWS,
    ConsolePreview,
    StreamOutput,
    RunningJob,
    start,
)


def ingest_climate(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    require_year: bool = False,
    every: str | None = None,
    shown_rows: int = CONSOLE_ROWS,
) -> RunningJob:
    """Append every line of the climate feed to a typed table and preview it on the console.

    Headers and blank lines are stored as mostly null rows unless ``require_year`` is set. An
    existing table keeps its rows and schema, even if it has no log position columns.
    """
    climate_df = with_row_id(
        parse_messages(open_topic(source).stream(spark), CLIMATE_LAYOUT)
    )
    if require_year:
        climate_df = climate_df.where("year IS NOT NULL")
    sink = ensure_table(spark, table, CLIMATE_TABLE).write
    console = ConsolePreview(rows=shown_rows)
    output = StreamOutput(
        "climate_rows", CLIMATE_TABLE.conform(climate_df), [sink], console=console
    )
    return start([output], checkpoint, every)


def summarize_climate(
    spark: SparkSession,
    source: str,
    summary: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Publish cumulative statistics for each longitude band after every batch."""
    lines_df = parse_messages(
        open_topic(source).stream(spark), CLIMATE_LAYOUT, LONGITUDE_BANDS
    )
    stats_df = summarize(lines_df, LONGITUDE_BANDS).withColumnRenamed("measure", "band")
    sink = Snapshot(spark, summary).write
    output = StreamOutput(
        "climate_summary",
        stats_df,
        [sink],
        "complete",
        ConsolePreview(rows=len(LONGITUDE_BANDS)),
    )
    return start([output], checkpoint, every)
