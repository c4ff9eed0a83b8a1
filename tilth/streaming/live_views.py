"""Incrementally maintained totals and rankings over the current farm lines.

A streaming aggregation cannot retract a line that a correction overwrites. Instead, each batch
looks up its keys in Spark's state store, retracts the overwritten lines from a ledger and adds
their replacements, so its cost scales with batch size rather than table size. The current lines
and the ledger are needed for recovery and are stored in the checkpoint directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros

from tilth.functions.time import from_utc_ntz
from tilth.operators.aggregates import select_highest_and_lowest
from tilth.operators.cleaning import drop_incomplete
from tilth.operators.ledger import balances, post
from tilth.operators.validation import filter_accepted_farm_lines
from tilth.records import FARM_KEY, LINE_POSITION_FIELDS, YIELD_AND_INPUTS
from tilth.sources.tables import Snapshot
from tilth.streaming.changes import build_changelog
from tilth.streaming.farm import read_farm_stream
from tilth.streaming.runner import StreamOutput, RunningJob, Transform, start


@dataclass(frozen=True)
class LiveView:
    """Totals of ``measures`` per group, over the current lines that have all ``required`` fields.

    ``present`` optionally transforms the totals before they are published.
    """

    name: str
    by: Sequence[str]
    measures: Sequence[str]
    required: Sequence[str] = ()
    present: Transform | None = None


def _get_most_fertilized_soils(totals: DataFrame) -> DataFrame:
    means_df = totals.withColumn(
        "mean_fertilizer_tons", expr("fertilizer_used_tons / records")
    )
    ranked_df = select_highest_and_lowest(
        means_df, ["crop_type"], "soil_type", "mean_fertilizer_tons"
    )
    highest_df = ranked_df.where("direction = 'highest'")
    return highest_df.select(
        "crop_type", "soil_type", "mean_fertilizer_tons", "records"
    )


IRRIGATION_TOTALS = LiveView("irrigation_totals", ["irrigation_type"], YIELD_AND_INPUTS)
FERTILIZER_RANKING = LiveView(
    "fertilizer_ranking",
    by=["crop_type", "soil_type"],
    measures=["fertilizer_used_tons"],
    required=["fertilizer_used_tons"],
    present=_get_most_fertilized_soils,
)


def _read_farm_changelog(
    spark: SparkSession, source: str, columns: Sequence[str]
) -> DataFrame:
    """Stream the given columns of the farm lines that each batch adds or retracts."""
    accepted_df = filter_accepted_farm_lines(
        read_farm_stream(spark, source, [*FARM_KEY, *columns])
    )
    broker_time_micros = unix_micros(from_utc_ntz(col("broker_time")))
    # Bucket IDs by all but their last two digits, so a bucket never holds more than 100 farms.
    bucket_key = expr("left(farm_id, length(farm_id) - 2)")
    return build_changelog(
        accepted_df,
        FARM_KEY,
        [broker_time_micros, *map(col, LINE_POSITION_FIELDS)],
        columns,
        bucket_key,
    )


def maintain_view(
    spark: SparkSession,
    view: LiveView,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Publish a view of the farm feed to ``output`` after every batch."""
    ledger = Snapshot(spark, f"{checkpoint}/{view.name}_ledger")
    output_snapshot = Snapshot(spark, output)

    def refresh_view(batch_df: DataFrame, batch_tag: str) -> None:
        # Both writes are idempotent: each is skipped on replay if it has already been committed.
        complete_changes_df = drop_incomplete(batch_df, view.required)
        previous_ledger_df = ledger.read() if ledger.exists() else None
        updated_ledger_df = ledger.write(
            post(previous_ledger_df, complete_changes_df, view.by, view.measures),
            batch_tag,
        )
        totals = balances(updated_ledger_df, view.by, view.measures)
        output_snapshot.write(
            view.present(totals) if view.present else totals, batch_tag
        )

    changelog_df = _read_farm_changelog(spark, source, [*view.by, *view.measures])
    stream_output = StreamOutput(
        view.name, changelog_df, [refresh_view], "update", growing_state=True
    )
    return start([stream_output], checkpoint, every)


def track_irrigation_totals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Maintain yield and input totals per irrigation type as lines are overwritten."""
    return maintain_view(spark, IRRIGATION_TOTALS, source, output, checkpoint, every)


def track_fertilizer_ranking(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> RunningJob:
    """Track the soil type with the highest mean fertilizer use per crop as corrections arrive."""
    return maintain_view(spark, FERTILIZER_RANKING, source, output, checkpoint, every)
