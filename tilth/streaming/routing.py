"""Route soil and climate lines from a shared topic to separate tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tilth.operators.parsing import parse_messages
from tilth.operators.validation import is_valid_soil, classify_line_feed
from tilth.records import LINE_POSITION_FIELDS, SOIL_LAYOUT
from tilth.sources.schemas import TableSpec
from tilth.sources.tables import ensure_table, open_table
from tilth.sources.topics import open_topic
from tilth.streaming.runner import StreamOutput, RunningJob, Sink, with_transform, start

ROUTES = ["soil", "climate", "unknown"]
ROUTED_LINES_TABLE = TableSpec(
    {
        "source": "string",
        **LINE_POSITION_FIELDS,
        "line": "string",
        "passes_soil_check": "boolean",
    }
)


def route_shared_topic(
    spark: SparkSession,
    sources: Mapping[str, str],
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Union named logs of mixed lines and write one table per route under ``output``."""
    streams = [
        open_topic(location).stream(spark).withColumn("source", lit(name))
        for name, location in sources.items()
    ]
    lines_df = parse_messages(
        reduce(DataFrame.unionByName, streams), SOIL_LAYOUT, ["n"]
    )
    routed_df = lines_df.withColumns(
        {"route": classify_line_feed(), "passes_soil_check": is_valid_soil()}
    )

    def make_route_sink(route: str) -> Sink:
        table = ensure_table(spark, f"{output}/{route}", ROUTED_LINES_TABLE)
        return with_transform(
            lambda batch_df: batch_df.where(col("route") == route), table.write
        )

    stream_df = routed_df.select(*ROUTED_LINES_TABLE.fields, "route")
    return start(
        [StreamOutput("routes", stream_df, list(map(make_route_sink, ROUTES)))],
        checkpoint,
        every,
    )


def route_counts(spark: SparkSession, output: str) -> DataFrame:
    """Count the lines written per source and route, and how many pass the soil check alone."""

    def read_route_table(route: str) -> DataFrame:
        table = open_table(spark, f"{output}/{route}", ROUTED_LINES_TABLE)
        return table.read().withColumn("route", lit(route))

    lines_df = reduce(DataFrame.unionByName, map(read_route_table, ROUTES))
    return lines_df.groupBy("source", "route").agg(
        count("*").alias("line_count"),
        count_if("passes_soil_check").alias("passing_soil_check"),
    )
