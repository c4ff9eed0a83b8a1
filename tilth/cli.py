"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tilth.jobs import (
    crop_recommender,
    farm_report,
    file_profile,
    soil_preparation,
    yield_study,
)
from tilth.plans.catalog import named_queries
from tilth.session import build_session
from tilth.sources.datasets import read_with_table_schema
from tilth.streaming import (
    climate,
    farm,
    feeds,
    live_views,
    routing,
    scoring,
    sensors,
    soil,
)
from tilth.streaming.runner import RunningJob
from tilth.workspace import batch_job

MAX_DISPLAY_ROWS = 20

_TOPIC_HELP = "kafka://host:port/topic, or a Parquet message log"
OPTION_HELP = {
    "source": _TOPIC_HELP,
    "soil": f"the soil feed: {_TOPIC_HELP}",
    "farm": f"the farm feed: {_TOPIC_HELP}",
    "climate": f"the climate feed: {_TOPIC_HELP}",
    "readings": "Parquet files of sensor readings",
    "target": "kafka://host:port/topic, or a folder for text files",
    "table": "a table folder, or cassandra://catalog.keyspace.table",
    "quarantine": "a table for the input that is set aside",
    "summary": "a folder for the live statistics",
    "checkpoint": "a folder for restart state; the job resumes from it",
    "every": 'keep running and look for input this often, such as "10 seconds"',
    "require_year": "leave out lines without a year, such as headers",
    "files": "delimited files with a header; soil jobs also take a .parquet archive of lines",
    "separator": "the character between fields (default: %(default)s)",
    "numeric": "columns to read as numbers, such as: ph rainfall",
    "shown_rows": "how many rows of each batch to print (default: %(default)s)",
    "quarantine_shifted": "set aside rows whose fields a decimal comma has shifted",
    "skip": "sections to leave out",
    "samples": "Parquet files of typed soil samples",
    "records": "Parquet files of typed farm records",
    "plots": "Parquet files of soil samples without a label",
    "model": "a model folder, or one version in it",
    "output": "a folder for the results",
    "estimate": "use estimated quartiles, which take fewer scans",
    "quartiles": "cover all seven measures and add estimated quartiles",
    "depth": "the depth of the trees (default: %(default)s)",
    "thorough": "train far larger ensembles",
    "without_farm_code": "do not use the farm id as a feature",
    "name": "the name of a query; list-queries shows them",
    "data": "a data folder with one <table>.parquet for each table",
}


@batch_job()
def flag_soil_feed(
    spark: SparkSession,
    source: str,
    samples: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Flag outliers among valid soil feed lines using fences computed from stored samples."""
    fences = soil_preparation.prepare_samples(
        read_with_table_schema(spark, samples, "soil_samples")
    ).fences
    return soil.flag_soil_outliers(spark, source, fences, table, checkpoint, every)


def route_topic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Route soil and climate lines from a shared topic to separate outputs."""
    return routing.route_shared_topic(
        spark, {"shared": source}, output, checkpoint, every
    )


def show_reconciliation(
    spark: SparkSession, soil: str, farm: str, climate: str, output: str
) -> None:
    """Reconcile the line counts of the three feeds with the rows written by ingest-feeds."""
    feeds.reconcile_feeds(spark, soil, farm, climate, output).show()


def show_soil_drift(spark: SparkSession, samples: str, table: str) -> None:
    """Show drift between stored soil samples and the feed's value counts from count-soil-values."""
    soil.compute_soil_drift(spark, samples, table).show()


@batch_job()
def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> str | None:
    """Run a named query, and write the result as Parquet or show its first rows."""
    result_df = named_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return output


COMMANDS: dict[str, Callable[..., RunningJob | str | None]] = {
    "ingest-feeds": feeds.ingest_feeds,
    "reconcile-feeds": show_reconciliation,
    "ingest-soil": soil.ingest_soil,
    "ingest-farm": farm.ingest_farm,
    "ingest-climate": climate.ingest_climate,
    "ingest-sensors": sensors.ingest_sensors,
    "publish-readings": sensors.publish_readings,
    "route-topic": route_topic,
    "preload-farm-table": farm.preload_farm_table,
    "quarantine-soil": soil.quarantine_soil,
    "quarantine-farm": farm.quarantine_farm,
    "clean-soil-feed": soil.clean_soil,
    "flag-soil-feed": flag_soil_feed,
    "summarize-soil": soil.summarize_soil,
    "count-soil-values": soil.count_soil_values,
    "show-soil-drift": show_soil_drift,
    "summarize-climate": climate.summarize_climate,
    "summarize-sensor-hours": sensors.summarize_sensor_hours,
    "track-irrigation-totals": live_views.track_irrigation_totals,
    "track-fertilizer-ranking": live_views.track_fertilizer_ranking,
    "farm-report": farm_report.write_farm_report,
    "encode-farms": farm_report.write_encoded_farms,
    "study-yield": yield_study.study_yield,
    "train-yield-model": yield_study.train_yield_model,
    "score-farm-feed": scoring.score_farm_feed,
    "profile-files": file_profile.profile_files,
    "import-soil-files": soil_preparation.import_soil_files,
    "clean-soil-files": soil_preparation.clean_soil_files,
    "prepare-soil-files": soil_preparation.prepare_soil_files,
    "remove-soil-outliers": soil_preparation.remove_soil_outliers,
    "write-training-sets": crop_recommender.write_training_sets,
    "build-crop-recommender": crop_recommender.build_crop_recommender,
    "train-from-soil-table": crop_recommender.train_from_soil_table,
    "train-crop-model": crop_recommender.train_crop_model,
    "recommend-crops": crop_recommender.recommend_crops,
    "score-soil-feed": scoring.score_soil_feed,
    "query": run_query,
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is inspect.Parameter.empty:
        kwargs = {"required": True}
    elif parameter.annotation is bool:
        kwargs = {"action": "store_true"}
    elif parameter.annotation == Sequence[str]:
        kwargs = {"default": parameter.default, "nargs": "+"}
    else:
        option_type = int if parameter.annotation is int else str
        kwargs = {"default": parameter.default, "type": option_type}
    flag = f"--{parameter.name.replace('_', '-')}"
    subparser.add_argument(flag, help=OPTION_HELP[parameter.name], **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "tilth", description="Farm, soil and climate jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    subparsers.add_parser("list-queries", help="Show the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Batch jobs print their output path; streaming jobs block until termination."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "list-queries":
        for name, query in named_queries().items():
            print(f"{name:32}{_docstring_summary(query)}")
        return
    if command == "query" and options["name"] not in named_queries():
        parser.error(f"there is no query named {options['name']}")

    result = COMMANDS[command](build_session(f"tilth {command}"), **options)
    if isinstance(result, RunningJob):
        result.wait()
    elif result:
        print(result)
