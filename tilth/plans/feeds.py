"""Queries that run a streaming job to the end of a message log and return its stored output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from tilth.jobs.farm_report import write_farm_report
from tilth.jobs.soil_preparation import prepare_samples
from tilth.operators.offsets import offset_gaps
from tilth.operators.parsing import parse_messages
from tilth.operators.quantiles import QUARTILES
from tilth.operators.upserts import build_version_history
from tilth.operators.validation import filter_accepted_farm_lines
from tilth.records import (
    FARM_LAYOUT,
    FARM_KEY,
    SENSOR_MEASURES,
    WRITE_ORDER_COLUMNS,
    to_ddl,
)
from tilth.sources import schemas
from tilth.sources.datasets import load, get_table_path
from tilth.sources.tables import Snapshot, open_table
from tilth.streaming import climate, farm, live_views, routing, sensors, soil
from tilth.workspace import batch_job, make_work_path


def _create_run_locations(spark: SparkSession, *names: str) -> list[str]:
    """Return new output and checkpoint paths for a single run."""
    run_dir = make_work_path(spark, "stream")
    return [f"{run_dir}/{name}" for name in names]


def soil_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the soil feed with a quarantine and running summary, and return the typed table."""
    table_path, checkpoint_path, quarantine_path, summary_path = _create_run_locations(
        spark, "soil", "checkpoint", "incomplete", "summary"
    )
    source_path = get_table_path(data_dir, "soil_messages")
    soil.ingest_soil(
        spark, source_path, table_path, checkpoint_path, quarantine_path, summary_path
    ).wait()
    return open_table(spark, table_path, schemas.SOIL_TABLE).read()


def soil_running_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final running count, mean, standard deviation and range of the three nutrients."""
    summary_path, checkpoint_path = _create_run_locations(
        spark, "summary", "checkpoint"
    )
    soil.summarize_soil(
        spark, get_table_path(data_dir, "soil_messages"), summary_path, checkpoint_path
    ).wait()
    return Snapshot(spark, summary_path).read()


def soil_running_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final running quartile estimates of all seven soil measures."""
    summary_path, checkpoint_path = _create_run_locations(
        spark, "summary", "checkpoint"
    )
    source_path = get_table_path(data_dir, "soil_messages")
    soil.summarize_soil(
        spark, source_path, summary_path, checkpoint_path, quartiles=True
    ).wait()
    return (
        Snapshot(spark, summary_path)
        .read()
        .select("measure", "value_count", *QUARTILES)
    )


def soil_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined soil lines with their missing or unparseable fields."""
    quarantine_path, checkpoint_path = _create_run_locations(
        spark, "incomplete", "checkpoint"
    )
    soil.quarantine_soil(
        spark,
        get_table_path(data_dir, "soil_messages"),
        quarantine_path,
        checkpoint_path,
    ).wait()
    return open_table(
        spark, quarantine_path, schemas.INCOMPLETE_SOIL_LINES_TABLE
    ).read()


def soil_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated samples from the soil feed."""
    table_path, checkpoint_path = _create_run_locations(spark, "clean", "checkpoint")
    soil.clean_soil(
        spark, get_table_path(data_dir, "soil_messages"), table_path, checkpoint_path
    ).wait()
    return open_table(spark, table_path, soil.CLEAN_SOIL_TABLE).read()


@batch_job()
def soil_stream_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each valid soil line against outlier bounds computed from the stored samples."""
    table_path, checkpoint_path = _create_run_locations(spark, "flags", "checkpoint")
    outlier_bounds = prepare_samples(load(spark, data_dir, "soil_samples")).fences
    source_path = get_table_path(data_dir, "soil_messages")
    soil.flag_soil_outliers(
        spark, source_path, outlier_bounds, table_path, checkpoint_path
    ).wait()
    return open_table(spark, table_path, soil.OUTLIER_FLAGS_TABLE).read()


def soil_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of each measure in the soil feed relative to the stored samples."""
    counts_path, checkpoint_path = _create_run_locations(spark, "counts", "checkpoint")
    soil.count_soil_values(
        spark, get_table_path(data_dir, "soil_messages"), counts_path, checkpoint_path
    ).wait()
    return soil.compute_soil_drift(
        spark, get_table_path(data_dir, "soil_samples"), counts_path
    )


def farm_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the farm feed and return the latest record for each farm, crop and season."""
    table_path, checkpoint_path, quarantine_path = _create_run_locations(
        spark, "farm", "checkpoint", "rejected"
    )
    farm.ingest_farm(
        spark,
        get_table_path(data_dir, "farm_messages"),
        table_path,
        checkpoint_path,
        quarantine_path,
    ).wait()
    return (
        open_table(spark, table_path, schemas.FARM_TABLE)
        .read()
        .select(*FARM_LAYOUT.names)
    )


def farm_report_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the farm feed, write the full report and return its category profile."""
    table_path, checkpoint_path, quarantine_path, report_path = _create_run_locations(
        spark, "farm", "checkpoint", "rejected", "report"
    )
    farm.ingest_farm(
        spark,
        get_table_path(data_dir, "farm_messages"),
        table_path,
        checkpoint_path,
        quarantine_path,
    ).wait()
    version_path = write_farm_report(
        spark, table_path, report_path, quarantine_shifted=True
    )
    return spark.read.parquet(f"{version_path}/category_profile")


def farm_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined farm lines with their rejection reasons."""
    quarantine_path, checkpoint_path = _create_run_locations(
        spark, "rejected", "checkpoint"
    )
    farm.quarantine_farm(
        spark,
        get_table_path(data_dir, "farm_messages"),
        quarantine_path,
        checkpoint_path,
    ).wait()
    return open_table(spark, quarantine_path, schemas.REJECTED_FARM_LINES_TABLE).read()


def farm_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored farm records and return each row with its merge outcome."""
    table_path, checkpoint_path, rejected_records_path, quarantine_path = (
        _create_run_locations(
            spark, "farm", "checkpoint", "rejected_records", "rejected_lines"
        )
    )
    farm.preload_farm_table(
        spark,
        get_table_path(data_dir, "farm_records"),
        table_path,
        rejected_records_path,
    )
    farm.ingest_farm(
        spark,
        get_table_path(data_dir, "farm_messages"),
        table_path,
        checkpoint_path,
        quarantine_path,
    ).wait()
    return farm.merge_outcomes(spark, table_path)


def farm_write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a batch and return all versions of each farm key in write order."""
    accepted_df = filter_accepted_farm_lines(
        parse_messages(load(spark, data_dir, "farm_messages"), FARM_LAYOUT)
    )
    history_df = build_version_history(
        accepted_df.select(*WRITE_ORDER_COLUMNS, *FARM_LAYOUT.names),
        FARM_KEY,
        WRITE_ORDER_COLUMNS,
    )
    return history_df.drop("broker_time")


def live_fertilizer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw farm messages to find each crop's soil with the highest mean fertilizer use."""
    ranking_path, checkpoint_path = _create_run_locations(
        spark, "ranking", "checkpoint"
    )
    source_path = get_table_path(data_dir, "farm_messages")
    live_views.track_fertilizer_ranking(
        spark, source_path, ranking_path, checkpoint_path
    ).wait()
    return Snapshot(spark, ranking_path).read()


def live_irrigation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yield and input totals by irrigation type, using the latest record per farm key."""
    totals_path, checkpoint_path = _create_run_locations(spark, "totals", "checkpoint")
    source_path = get_table_path(data_dir, "farm_messages")
    live_views.track_irrigation_totals(
        spark, source_path, totals_path, checkpoint_path
    ).wait()
    return Snapshot(spark, totals_path).read()


def climate_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed climate table that ingestion builds, with a row for every line."""
    table_path, checkpoint_path = _create_run_locations(spark, "climate", "checkpoint")
    climate.ingest_climate(
        spark, get_table_path(data_dir, "climate_messages"), table_path, checkpoint_path
    ).wait()
    return open_table(spark, table_path, schemas.CLIMATE_TABLE).read()


def climate_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the stored climate table, continued with the feed in the columns that it has."""
    table_path, checkpoint_path = _create_run_locations(spark, "climate", "checkpoint")
    history_df = load(spark, data_dir, "climate_history")
    history_df.write.parquet(table_path)
    climate.ingest_climate(
        spark, get_table_path(data_dir, "climate_messages"), table_path, checkpoint_path
    ).wait()
    existing_ids_df = history_df.select("id", lit(False).alias("is_new"))
    return (
        spark.read.parquet(table_path)
        .join(existing_ids_df, "id", "left")
        .fillna({"is_new": True})
    )


def climate_running_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final running count, mean, standard deviation and range of each longitude band."""
    summary_path, checkpoint_path = _create_run_locations(
        spark, "summary", "checkpoint"
    )
    source_path = get_table_path(data_dir, "climate_messages")
    climate.summarize_climate(spark, source_path, summary_path, checkpoint_path).wait()
    return Snapshot(spark, summary_path).read()


def sensor_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sensor readings and return each JSON message with its parsed fields."""
    output_path, checkpoint_path = _create_run_locations(
        spark, "messages", "checkpoint"
    )
    sensors.publish_readings(
        spark, get_table_path(data_dir, "sensor_readings"), output_path, checkpoint_path
    ).wait()
    payload_schema = to_ddl(
        {"timestamp": "string", **dict.fromkeys(SENSOR_MEASURES, "double")}
    )
    published_df = spark.read.text(output_path).select(
        "value", from_json("value", payload_schema).alias("members")
    )
    return published_df.select("value", "members.*").toDF(
        "message", "timestamp_text", *SENSOR_MEASURES
    )


def sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readings from all well-formed sensor messages with a valid timestamp."""
    table_path, checkpoint_path, quarantine_path = _create_run_locations(
        spark, "readings", "checkpoint", "rejected"
    )
    source_path = get_table_path(data_dir, "sensor_messages")
    sensors.ingest_sensors(
        spark, source_path, table_path, checkpoint_path, quarantine_path
    ).wait()
    return open_table(spark, table_path, schemas.SENSOR_TABLE).read()


def sensor_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statistics for the three sensor measures, including late-arriving readings."""
    table_path, checkpoint_path = _create_run_locations(spark, "hours", "checkpoint")
    source_path = get_table_path(data_dir, "sensor_messages")
    sensors.summarize_sensor_hours(
        spark, source_path, table_path, checkpoint_path
    ).wait()
    return open_table(spark, table_path, sensors.HOURLY_TABLE).read()


def shared_topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the soil and climate logs as a single stream and return line counts per route."""
    output_path, checkpoint_path = _create_run_locations(spark, "routes", "checkpoint")
    source_paths = {
        name: get_table_path(data_dir, name)
        for name in ("soil_messages", "climate_messages")
    }
    routing.route_shared_topic(spark, source_paths, output_path, checkpoint_path).wait()
    return routing.route_counts(spark, output_path).withColumnRenamed(
        "source", "source_table"
    )


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each feed, which ingestion silently skips."""
    message_dfs = [
        load(spark, data_dir, f"{feed}_messages").withColumn("feed", lit(feed))
        for feed in ("soil", "farm", "climate", "sensor")
    ]
    return offset_gaps(reduce(DataFrame.union, message_dfs), ["feed", "msg_partition"])
