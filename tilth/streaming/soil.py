"""Streaming jobs for the soil feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tilth.operators.cleaning import deduplicate_stream
from tilth.operators.drift import compare_distributions, value_counts
from tilth.operators.outliers import Fence, flag_outliers
from tilth.operators.parsing import parse_messages, with_row_id
from tilth.operators.profile import MOMENTS, summarize
from tilth.operators.sketches import RUNNING_QUARTILES
from tilth.operators.validation import (
    parse_complete_soil_samples,
    find_incomplete_rows,
    is_valid_soil,
)
from tilth.records import NUTRIENTS, SOIL_LAYOUT, SOIL_MEASURES
from tilth.sources.datasets import read_with_table_schema
from tilth.sources.schemas import (
    INCOMPLETE_SOIL_LINES_TABLE,
    SOIL_TABLE,
    TableSpec,
    make_line_table_spec,
)
from tilth.sources.tables import Snapshot, ensure_table, open_table
from tilth.sources.topics import open_topic
from tilth.streaming.runner import (
    CONSOLE_ROWS,
    ConsolePreview,
    StreamOutput,
    RunningJob,
    with_transform,
    start,
)

CLEAN_SOIL_TABLE = TableSpec(SOIL_LAYOUT.fields)
OUTLIER_FLAGS_TABLE = make_line_table_spec(outliers="int", first_outlier="string")
VALUE_COUNTS_TABLE = TableSpec(
    {"measure": "string", "value": "double", "records": "bigint"}
)


def read_soil_stream(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a stream of parsed soil lines, including invalid ones."""
    return parse_messages(open_topic(source).stream(spark), SOIL_LAYOUT, columns)


def _to_soil_table_rows(lines: DataFrame) -> DataFrame:
    return SOIL_TABLE.conform(with_row_id(lines.where(is_valid_soil())))


def _get_incomplete_lines(lines: DataFrame) -> DataFrame:
    return find_incomplete_rows(lines, SOIL_LAYOUT.names).withColumn(
        "also_stored", is_valid_soil()
    )


def _build_summary_output(
    spark: SparkSession, source: str, summary: str, quartiles: bool
) -> StreamOutput:
    measures = SOIL_MEASURES if quartiles else NUTRIENTS
    statistics = {**MOMENTS, **RUNNING_QUARTILES} if quartiles else MOMENTS
    valid_df = read_soil_stream(spark, source, measures).where(is_valid_soil())
    stats_df = summarize(valid_df, measures, statistics=statistics)
    name = "soil_quartiles" if quartiles else "soil_summary"
    sink = Snapshot(spark, summary).write
    return StreamOutput(
        name, stats_df, [sink], "complete", ConsolePreview(rows=len(measures))
    )


def ingest_soil(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    quarantine: str | None = None,
    summary: str | None = None,
    every: str | None = None,
    shown_rows: int = CONSOLE_ROWS,
) -> RunningJob:
    """Append valid soil lines to a typed table and preview each batch on the console.

    If set, ``quarantine`` receives lines with a null field, even those also written to ``table``,
    and ``summary`` receives running statistics for the three nutrients.
    """
    sinks = [
        with_transform(
            _to_soil_table_rows, ensure_table(spark, table, SOIL_TABLE).write
        )
    ]
    if quarantine:
        quarantine_table = ensure_table(spark, quarantine, INCOMPLETE_SOIL_LINES_TABLE)
        sinks.append(with_transform(_get_incomplete_lines, quarantine_table.write))
    console = ConsolePreview(_to_soil_table_rows, shown_rows)
    outputs = [
        StreamOutput(
            "soil_rows", read_soil_stream(spark, source), sinks, console=console
        )
    ]
    if summary:
        outputs.append(_build_summary_output(spark, source, summary, quartiles=False))
    return start(outputs, checkpoint, every)


def summarize_soil(
    spark: SparkSession,
    source: str,
    summary: str,
    checkpoint: str,
    quartiles: bool = False,
    every: str | None = None,
) -> RunningJob:
    """Publish cumulative nutrient statistics for valid soil lines after every batch.

    If ``quartiles`` is set, cover all seven measures and add approximate quartiles. In both cases,
    the state is a single row of partial sums and sketches.
    """
    return start(
        [_build_summary_output(spark, source, summary, quartiles)], checkpoint, every
    )


def quarantine_soil(
    spark: SparkSession,
    source: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Quarantine soil lines with missing or unparseable fields and record those field names."""
    sink = ensure_table(spark, quarantine, INCOMPLETE_SOIL_LINES_TABLE).write
    incomplete_df = _get_incomplete_lines(read_soil_stream(spark, source))
    return start(
        [StreamOutput("soil_incomplete", incomplete_df, [sink])], checkpoint, every
    )


def clean_soil(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Append complete soil samples to a table, deduplicating across the entire stream history."""
    deduplicated_df = deduplicate_stream(
        parse_complete_soil_samples(read_soil_stream(spark, source))
    )
    sink = ensure_table(spark, table, CLEAN_SOIL_TABLE).write
    output = StreamOutput(
        "soil_clean", deduplicated_df, [sink], "update", growing_state=True
    )
    return start([output], checkpoint, every)


def flag_soil_outliers(
    spark: SparkSession,
    source: str,
    fences: Sequence[Fence],
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Count the measures outside the fixed outlier bounds for each valid soil line."""
    valid_df = read_soil_stream(spark, source, SOIL_MEASURES).where(is_valid_soil())
    flags_df = OUTLIER_FLAGS_TABLE.conform(flag_outliers(valid_df, fences))
    sink = ensure_table(spark, table, OUTLIER_FLAGS_TABLE).write
    return start([StreamOutput("soil_outliers", flags_df, [sink])], checkpoint, every)


def count_soil_values(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Append per-batch value counts for each soil measure to a table."""
    valid_df = (
        read_soil_stream(spark, source, SOIL_MEASURES)
        .where(is_valid_soil())
        .select(SOIL_MEASURES)
    )
    counts_table = ensure_table(spark, table, VALUE_COUNTS_TABLE)
    sink = with_transform(
        lambda batch_df: value_counts(batch_df, SOIL_MEASURES), counts_table.write
    )
    return start([StreamOutput("soil_values", valid_df, [sink])], checkpoint, every)


def compute_soil_drift(spark: SparkSession, samples_path: str, table: str) -> DataFrame:
    """Compute distribution drift between the stored samples and ``count_soil_values`` output."""
    baseline_df = read_with_table_schema(spark, samples_path, "soil_samples").where(
        is_valid_soil()
    )
    feed_counts_df = open_table(spark, table, VALUE_COUNTS_TABLE).read()
    return compare_distributions(
        value_counts(baseline_df, SOIL_MEASURES), feed_counts_df, SOIL_MEASURES
    )
