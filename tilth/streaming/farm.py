"""Streaming jobs for the farm feed, where later lines overwrite earlier ones with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from tilth.operators.cleaning import finite_or_null
from tilth.operators.parsing import parse_messages
from tilth.operators.validation import (
    accepted,
    check_farm_lines,
    has_farm_key,
    has_valid_farm_id,
    rejected,
)
from tilth.records import FARM_LAYOUT, FARM_KEY, FARM_MEASURES, WRITE_ORDER_COLUMNS
from tilth.sources.datasets import read_with_table_schema
from tilth.sources.schemas import (
    FARM_TABLE,
    REJECTED_FARM_LINES_TABLE,
    REJECTED_FARM_RECORDS_TABLE,
)
from tilth.sources.tables import ensure_table, open_table
from tilth.sources.topics import open_topic
from tilth.streaming.runner import (
    CONSOLE_ROWS,
    ConsolePreview,
    StreamOutput,
    RunningJob,
    with_transform,
    start,
)


def read_farm_stream(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a stream of parsed farm lines, including invalid ones."""
    return parse_messages(open_topic(source).stream(spark), FARM_LAYOUT, columns)


def _filter_valid_farm_ids(lines: DataFrame) -> DataFrame:
    return lines.where(has_valid_farm_id()).select(*FARM_LAYOUT.names)


def ingest_farm(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    quarantine: str,
    every: str | None = None,
    shown_rows: int = CONSOLE_ROWS,
) -> RunningJob:
    """Upsert the farm feed into a table keyed by farm, crop and season.

    The line with the latest broker timestamp wins, regardless of which batch it arrives in. Lines
    with an invalid ID or a missing key field go to ``quarantine``.
    """
    sinks = [
        with_transform(accepted, ensure_table(spark, table, FARM_TABLE).write),
        with_transform(
            rejected, ensure_table(spark, quarantine, REJECTED_FARM_LINES_TABLE).write
        ),
    ]
    lines_df = check_farm_lines(read_farm_stream(spark, source))
    output = StreamOutput(
        "farm_rows",
        lines_df,
        sinks,
        console=ConsolePreview(_filter_valid_farm_ids, shown_rows),
    )
    return start([output], checkpoint, every)


def quarantine_farm(
    spark: SparkSession,
    source: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Write invalid farm lines to ``quarantine`` with their rejection reasons."""
    rejected_df = rejected(check_farm_lines(read_farm_stream(spark, source, FARM_KEY)))
    sink = ensure_table(spark, quarantine, REJECTED_FARM_LINES_TABLE).write
    return start(
        [StreamOutput("farm_rejected", rejected_df, [sink])], checkpoint, every
    )


def preload_farm_table(
    spark: SparkSession, records: str, table: str, quarantine: str
) -> None:
    """Seed the keyed farm table once with stored records, which the feed can later overwrite.

    For each key, the highest ``seq`` wins. Records with a null key field go to ``quarantine``.
    """
    records_df = read_with_table_schema(spark, records, "farm_records")
    null_positions = {
        name: lit(None).cast(FARM_TABLE.fields[name]) for name in WRITE_ORDER_COLUMNS
    }
    valid_df = finite_or_null(
        records_df.where(has_farm_key()), FARM_MEASURES
    ).withColumns(null_positions)
    ensure_table(spark, table, FARM_TABLE).write(valid_df, "preload")
    rejected_df = records_df.where(~has_farm_key())
    ensure_table(spark, quarantine, REJECTED_FARM_RECORDS_TABLE).write(
        rejected_df, "preload"
    )


def merge_outcomes(spark: SparkSession, table: str) -> DataFrame:
    """Return the farm table with each row's upsert outcome: "kept", "inserted" or "updated"."""
    is_preload_only = isnull("broker_time")
    is_feed_only = isnull("seq")
    outcome = (
        when(is_preload_only, "kept")
        .when(is_feed_only, "inserted")
        .otherwise("updated")
    )
    return (
        open_table(spark, table, FARM_TABLE)
        .read()
        .select(*FARM_LAYOUT.names, outcome.alias("outcome"))
    )
