"""Ingest the soil, farm and climate feeds together, and reconcile counts to detect data loss."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tilth.operators.parsing import parse_messages
from tilth.operators.validation import is_accepted_farm_line, is_valid_soil
from tilth.records import (
    CLIMATE_LAYOUT,
    FARM_LAYOUT,
    FARM_KEY,
    SOIL_LAYOUT,
    RecordLayout,
)
from tilth.sources.schemas import CLIMATE_TABLE, FARM_TABLE, SOIL_TABLE
from tilth.sources.tables import open_table
from tilth.sources.topics import open_topic
from tilth.streaming.climate import ingest_climate
from tilth.streaming.farm import ingest_farm
from tilth.streaming.runner import CONSOLE_ROWS, RunningJob
from tilth.streaming.soil import ingest_soil

FEED_TABLES = {"soil": SOIL_TABLE, "farm": FARM_TABLE, "climate": CLIMATE_TABLE}


def ingest_feeds(
    spark: SparkSession,
    soil: str,
    farm: str,
    climate: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    shown_rows: int = CONSOLE_ROWS,
) -> RunningJob:
    """Run soil, farm and climate ingestion as one job, with all their tables under ``output``.

    Each query has its own checkpoint under ``checkpoint``. If one query fails, all are stopped.
    """
    common_kwargs = {"checkpoint": checkpoint, "every": every, "shown_rows": shown_rows}
    soil_outputs = {
        "quarantine": f"{output}/soil_incomplete",
        "summary": f"{output}/soil_summary",
    }
    farm_outputs = {"quarantine": f"{output}/farm_rejected"}

    def start_queries() -> Iterator[StreamingQuery]:
        yield from ingest_farm(
            spark, farm, f"{output}/farm", **farm_outputs, **common_kwargs
        ).queries
        yield from ingest_soil(
            spark, soil, f"{output}/soil", **soil_outputs, **common_kwargs
        ).queries
        yield from ingest_climate(
            spark, climate, f"{output}/climate", **common_kwargs
        ).queries

    return RunningJob(start_queries())


def reconcile_feeds(
    spark: SparkSession, soil: str, farm: str, climate: str, output: str
) -> DataFrame:
    """Return ``messages``, ``line_count``, ``accepted`` and ``stored`` counts for each ``feed``.

    Counts are computed directly from the source logs and target tables, so neither side relies on
    the job's own metrics.
    """
    source_counts = {
        "soil": _count_messages_and_lines(
            open_topic(soil).read(spark), SOIL_LAYOUT, ["n"], is_valid_soil()
        ),
        "farm": _count_messages_and_lines(
            open_topic(farm).read(spark), FARM_LAYOUT, FARM_KEY, is_accepted_farm_line()
        ),
        "climate": _count_messages_and_lines(
            open_topic(climate).read(spark), CLIMATE_LAYOUT, [], lit(True)
        ),
    }
    count_dfs = []
    for feed, spec in FEED_TABLES.items():
        target_count_df = (
            open_table(spark, f"{output}/{feed}", spec)
            .read()
            .selectExpr("count(*) AS stored")
        )
        count_dfs += [
            df.withColumn("feed", lit(feed))
            for df in (source_counts[feed], target_count_df)
        ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    metrics = ["messages", "line_count", "accepted", "stored"]
    return combined_df.groupBy("feed").agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    )


def _count_messages_and_lines(
    df: DataFrame, layout: RecordLayout, fields: Sequence[str], is_valid: Column
) -> DataFrame:
    """Count messages and lines in one pass. A null payload counts as a message but not a line."""
    filled_df = df.selectExpr(
        "nvl(value, X'') AS value", "value IS NOT NULL AS is_line"
    )
    return parse_messages(filled_df, layout, fields).agg(
        count_if(col("line_no") == 0).alias("messages"),
        count_if("is_line").alias("line_count"),
        count_if(col("is_line") & is_valid).alias("accepted"),
    )
