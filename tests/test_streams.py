"""Tests for streaming jobs across batches, restarts, replays and failures, using synthetic data."""

import shutil
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    column_values,
    append_messages,
    make_message,
    collect_rows,
    read_stored_table,
)
from tilth.jobs.crop_recommender import train_crop_model
from tilth.jobs.soil_preparation import prepare_samples
from tilth.jobs.yield_study import train_yield_model
from tilth.records import FARM_LAYOUT, SENSOR_FIELDS
from tilth.sources import schemas
from tilth.sources.datasets import TABLE_FIELDS, load, get_table_path
from tilth.sources.tables import Snapshot, ensure_table, open_table
from tilth.sources.topics import FolderTopic, stream_parquet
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
from tilth.streaming.runner import StreamOutput, start
from tilth.workspace import run_in_parallel


@dataclass(frozen=True)
class StreamCase:
    """A job taking ``(spark, source, output, checkpoint)``, its input log and expected output."""

    job: object
    log: str
    expected: object
    spec: schemas.TableSpec | None = None
    read: object = None

    def output(self, spark, path) -> list[dict]:
        table = (
            open_table(spark, path, self.spec) if self.spec else Snapshot(spark, path)
        )
        return collect_rows(self.read(spark, path) if self.read else table.read())


def with_quarantine(job):
    return lambda spark, source, table, checkpoint: job(
        spark, source, table, checkpoint, f"{table}-rejected"
    )


CASES = {
    "soil table": StreamCase(
        soil.ingest_soil, "soil", brute_force.soil_table, schemas.SOIL_TABLE
    ),
    "soil summary": StreamCase(soil.summarize_soil, "soil", brute_force.soil_summary),
    "clean soil": StreamCase(
        soil.clean_soil, "soil", brute_force.clean_soil_feed, soil.CLEAN_SOIL_TABLE
    ),
    "farm table": StreamCase(
        with_quarantine(farm.ingest_farm),
        "farm",
        brute_force.farm_table,
        schemas.FARM_TABLE,
    ),
    "farm quarantine": StreamCase(
        farm.quarantine_farm,
        "farm",
        brute_force.rejected_farms,
        schemas.REJECTED_FARM_LINES_TABLE,
    ),
    "totals": StreamCase(
        live_views.track_irrigation_totals, "farm", brute_force.irrigation_totals
    ),
    "ranking": StreamCase(
        live_views.track_fertilizer_ranking, "farm", brute_force.fertilizer_ranking
    ),
    "climate table": StreamCase(
        climate.ingest_climate,
        "climate",
        brute_force.climate_table,
        schemas.CLIMATE_TABLE,
    ),
    "climate summary": StreamCase(
        climate.summarize_climate, "climate", brute_force.climate_summary
    ),
    "soil quarantine": StreamCase(
        soil.quarantine_soil,
        "soil",
        brute_force.incomplete_soil,
        schemas.INCOMPLETE_SOIL_LINES_TABLE,
    ),
    "sensor table": StreamCase(
        with_quarantine(sensors.ingest_sensors),
        "sensor",
        brute_force.sensor_table,
        schemas.SENSOR_TABLE,
    ),
    "sensor hours": StreamCase(
        sensors.summarize_sensor_hours,
        "sensor",
        brute_force.sensor_hours,
        sensors.HOURLY_TABLE,
    ),
}


def copy_uncommitted_checkpoint(checkpoint: str) -> str:
    """Copy a checkpoint without its last commit to simulate a crash between write and commit."""

    def ignore_last_commit(directory, names):
        batch_ids = [
            int(name)
            for name in names
            if name.isdigit() and directory.endswith("commits")
        ]
        return [str(max(batch_ids)), f".{max(batch_ids)}.crc"] if batch_ids else []

    return shutil.copytree(
        checkpoint, f"{checkpoint}-crashed", ignore=ignore_last_commit
    )


def run_in_three_instalments(
    spark, case: StreamCase, data_dir: str, work: Path
) -> list[dict]:
    """Run a job in three batches, newest messages first, replaying the second after a restart."""
    messages = sorted(
        read_stored_table(data_dir, f"{case.log}_messages"),
        key=lambda message: message["broker_time"],
    )
    batch_size = len(messages) // 3
    output = str(work / "output")
    checkpoint = str(work / "checkpoint")
    source = f"{work}/log?maxFilesPerTrigger=1"
    append_messages(work / "log", messages[2 * batch_size :])
    append_messages(work / "log", messages[batch_size : 2 * batch_size])
    case.job(spark, source, output, checkpoint).wait()
    append_messages(work / "log", messages[:batch_size])
    case.job(spark, source, output, copy_uncommitted_checkpoint(checkpoint)).wait()
    return case.output(spark, output)


@pytest.fixture(scope="module")
def interrupted(spark, folders, tmp_path_factory) -> dict[str, list[dict]]:
    run = partial(run_in_three_instalments, spark)
    runs = [
        partial(run, case, folders["odd"], tmp_path_factory.mktemp("job"))
        for case in CASES.values()
    ]
    return dict(zip(CASES, run_in_parallel(spark, runs)))


@pytest.mark.parametrize("name", CASES)
def test_output_is_unaffected_by_late_messages_restarts_and_replays(
    interrupted, folders, name
):
    expected = CASES[name].expected(folders["odd"])
    assert_same_rows(
        [brute_force.select_columns(row, expected[0]) for row in interrupted[name]],
        expected,
    )


def test_line_ids_are_independent_of_batching(spark, interrupted, folders, tmp_path):
    table = str(tmp_path / "soil")
    source = f"{folders['odd']}/soil_messages.parquet"
    soil.ingest_soil(spark, source, table, str(tmp_path / "checkpoint")).wait()
    assert_same_rows(
        CASES["soil table"].output(spark, table), interrupted["soil table"]
    )


@pytest.fixture(scope="module")
def prepared_cases(spark, folders, tmp_path_factory) -> dict[str, StreamCase]:
    """Build cases for jobs that require outlier fences, a trained model or a preloaded table."""
    records_path, samples_path = (
        get_table_path(folders["odd"], name)
        for name in ("farm_records", "soil_samples")
    )
    models_dir = tmp_path_factory.mktemp("models")
    fences = prepare_samples(load(spark, folders["odd"], "soil_samples")).fences
    yield_model = train_yield_model(spark, records_path, f"{models_dir}/yield")
    crop_model = train_crop_model(spark, samples_path, f"{models_dir}/crop", depth=3)

    def bind_argument(job, argument):
        return lambda spark, source, table, checkpoint: job(
            spark, source, argument, table, checkpoint
        )

    def preload_and_merge(spark, source, table, checkpoint):
        farm.preload_farm_table(spark, records_path, table, f"{table}-keyless")
        return with_quarantine(farm.ingest_farm)(spark, source, table, checkpoint)

    def route(spark, source, output, checkpoint):
        return routing.route_shared_topic(spark, {"shared": source}, output, checkpoint)

    return {
        "flags": StreamCase(
            bind_argument(soil.flag_soil_outliers, fences),
            "soil",
            None,
            soil.OUTLIER_FLAGS_TABLE,
        ),
        "yields": StreamCase(
            bind_argument(scoring.score_farm_feed, yield_model),
            "farm",
            None,
            scoring.YIELD_PREDICTIONS_TABLE,
        ),
        "crops": StreamCase(
            bind_argument(scoring.score_soil_feed, crop_model),
            "soil",
            None,
            scoring.CROP_PREDICTIONS_TABLE,
        ),
        "merge": StreamCase(preload_and_merge, "farm", None, read=farm.merge_outcomes),
        "routes": StreamCase(route, "soil", None, read=routing.route_counts),
    }


@pytest.mark.parametrize("name", ["flags", "yields", "crops", "merge", "routes"])
def test_interrupted_run_matches_uninterrupted_run(
    spark, folders, prepared_cases, tmp_path, name
):
    case = prepared_cases[name]
    baseline_path = str(tmp_path / "whole")
    job = case.job(
        spark,
        get_table_path(folders["odd"], f"{case.log}_messages"),
        baseline_path,
        f"{baseline_path}-state",
    )
    actual = run_in_three_instalments(spark, case, folders["odd"], tmp_path)
    job.wait()
    assert actual
    assert_same_rows(actual, case.output(spark, baseline_path))


def test_running_quartiles_are_correct_after_replay(spark, folders, tmp_path):
    case = StreamCase(partial(soil.summarize_soil, quartiles=True), "soil", None)
    lines = brute_force.valid_soil(folders["odd"])
    for row in run_in_three_instalments(spark, case, folders["odd"], tmp_path):
        values = column_values(
            brute_force.drop_incomplete_rows(lines, [row["measure"]]), row["measure"]
        )
        assert row["value_count"] == len(values)
        brute_force.assert_near_quantile(row["median"], values, 0.5, 0.01)


def test_readings_are_published_exactly_once_across_replay(spark, folders, tmp_path):
    readings = read_stored_table(folders["odd"], "sensor_readings")
    fields = TABLE_FIELDS["sensor_readings"]
    target = str(tmp_path / "sent")
    checkpoint = str(tmp_path / "state")
    source = append_parquet_file(tmp_path / "readings", fields, readings[:50])
    sensors.publish_readings(spark, source, target, checkpoint).wait()
    append_parquet_file(source, fields, readings[50:])
    sensors.publish_readings(
        spark, source, target, copy_uncommitted_checkpoint(checkpoint)
    ).wait()
    sensors.publish_readings(
        spark, source, f"{target}-whole", f"{checkpoint}-whole"
    ).wait()
    actual, expected = (
        sorted(spark.read.text(path).select("value").collect())
        for path in (target, f"{target}-whole")
    )
    assert actual == expected and len(actual) == len(readings)


def test_deleted_source_file_fails_the_stream(spark, tmp_path):
    def delete_file_and_count(batch_df, batch_tag):
        (tmp_path / "readings" / "0.parquet").unlink()
        batch_df.count()

    source = append_parquet_file(
        tmp_path / "readings", SENSOR_FIELDS, [{"temperature": 1.0}]
    )
    output = StreamOutput(
        "lossy", stream_parquet(spark, source, SENSOR_FIELDS), [delete_file_and_count]
    )
    with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
        start([output], str(tmp_path / "state")).wait()


def test_console_output_reports_truncation(spark, tmp_path, capfd):
    source = append_messages(tmp_path / "log", [make_message(1, "1990\n1991\n1992")])
    for row_limit in (2, 3):
        table = f"{tmp_path}/table-{row_limit}"
        checkpoint = f"{tmp_path}/state-{row_limit}"
        climate.ingest_climate(
            spark, source, table, checkpoint, shown_rows=row_limit
        ).wait()
        captured = "".join(capfd.readouterr())
        assert (" 1992 " in captured, "only the first" in captured) == (
            row_limit == 3,
            row_limit == 2,
        )


def make_farm_line(farm_id, irrigation, crop_yield) -> str:
    return f"{farm_id},Rice,1,{irrigation},2,3,{crop_yield},Clay,Rabi,4"


def test_correction_fully_retracts_previous_value_from_totals(spark, tmp_path):
    def ingest_and_get_totals(*messages):
        source = append_messages(tmp_path / "log", messages)
        output = str(tmp_path / "totals")
        live_views.track_irrigation_totals(
            spark, source, output, str(tmp_path / "state")
        ).wait()
        snapshot_rows = Snapshot(spark, output).read().collect()
        return {
            row.irrigation_type: (row.records, row.yield_tons) for row in snapshot_rows
        }

    lines = [
        make_farm_line("F1", "Drip", 0.1),
        make_farm_line("F2", "Drip", 1e30),
        make_farm_line("F3", "x", 5),
    ]
    assert ingest_and_get_totals(make_message(1, "\n".join(lines))) == {
        "Drip": (2, 1e30),
        "x": (1, 5),
    }
    corrections = "\n".join(
        [make_farm_line("F2", "Flood", 7), make_farm_line("F3", "Flood", "NA")]
    )
    assert ingest_and_get_totals(make_message(2, corrections)) == {
        "Drip": (1, 0.1),
        "Flood": (2, 7),
    }


def test_small_batch_accesses_only_affected_state_rows(spark, tmp_path):
    def ingest_and_get_state_metrics(offset: int, lines: list[str]) -> dict:
        source = append_messages(
            tmp_path / "log", [make_message(offset, "\n".join(lines))]
        )
        job = live_views.track_irrigation_totals(
            spark, source, output, str(tmp_path / "state")
        )
        job.wait()
        return job.queries[0].lastProgress.stateOperators[0]

    output = str(tmp_path / "totals")
    first_metrics = ingest_and_get_state_metrics(
        1, [make_farm_line(f"F{i}", "Drip", 1) for i in range(10_000, 30_000)]
    )
    second_metrics = ingest_and_get_state_metrics(
        2, [make_farm_line("F12345", "Flood", crop_yield) for crop_yield in range(5000)]
    )
    assert (first_metrics.numRowsUpdated, second_metrics.numRowsUpdated) == (200, 1)
    assert second_metrics.customMetrics["rocksdbGetCount"] == 1
    assert second_metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    totals_df = (
        Snapshot(spark, output)
        .read()
        .select("irrigation_type", "records", "yield_tons")
    )
    assert sorted(totals_df.collect()) == [("Drip", 19_999, 19_999), ("Flood", 1, 4999)]


@pytest.mark.parametrize("step", ["post", "balances"])
def test_totals_recover_from_failure_between_writes(spark, tmp_path, monkeypatch, step):
    def ingest_line(offset: int, line: str) -> None:
        source = append_messages(tmp_path / "log", [make_message(offset, line)])
        live_views.track_irrigation_totals(
            spark, source, output, str(tmp_path / "state")
        ).wait()

    output = str(tmp_path / "totals")
    ingest_line(1, make_farm_line("F1", "Drip", 1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_views, step, None)
        ingest_line(2, make_farm_line("F1", "Flood", 2))
    ingest_line(3, make_farm_line("F2", "Flood", 4))
    totals_df = (
        Snapshot(spark, output)
        .read()
        .select("irrigation_type", "records", "yield_tons")
    )
    assert totals_df.collect() == [("Flood", 2, 6.0)]


def test_new_checkpoint_appends_to_existing_table(spark, tmp_path):
    table = str(tmp_path / "soil")
    for run in (1, 2):
        source = append_messages(
            tmp_path / f"log-{run}", [make_message(run, f"{run};0;0")]
        )
        soil.ingest_soil(
            spark, source, table, str(tmp_path / f"checkpoint-{run}")
        ).wait()
    assert sorted(column_values(collect_rows(spark.read.parquet(table)), "n")) == [1, 2]


def test_soil_ingestion_writes_all_outputs(spark, tmp_path, capfd):
    source = append_messages(
        tmp_path / "log", [make_message(1, "N;P;K\n2;3;4;20,5;60;7;90;tea\n4;x;6")]
    )
    table, checkpoint, quarantine, summary = (str(tmp_path / name) for name in "tcqs")
    soil.ingest_soil(spark, source, table, checkpoint, quarantine, summary).wait()

    quarantined_df = spark.read.parquet(quarantine).select("line_no", "also_stored")
    assert sorted(quarantined_df.collect()) == [(0, False), (2, True)]
    means_df = Snapshot(spark, summary).read().select("measure", "value_count", "mean")
    assert means_df.collect() == [("n", 2, 3.0), ("p", 1, 3.0), ("k", 2, 5.0)]
    assert "tea" in "".join(capfd.readouterr())


def test_preload_is_idempotent(spark, folders, tmp_path):
    table = str(tmp_path / "farm")
    records_path = f"{folders['odd']}/farm_records.parquet"
    for _ in range(2):
        farm.preload_farm_table(spark, records_path, table, str(tmp_path / "keyless"))
    rows = read_stored_table(folders["odd"], "farm_records")
    keyed_rows = brute_force.drop_incomplete_rows(rows, schemas.FARM_TABLE.key)
    assert spark.read.parquet(str(tmp_path / "keyless")).count() == len(rows) - len(
        keyed_rows
    )
    unchanged_df = (
        farm.merge_outcomes(spark, table)
        .where("outcome = 'kept'")
        .select(*FARM_LAYOUT.names)
    )
    assert unchanged_df.count() == len(
        brute_force.distinct(keyed_rows, schemas.FARM_TABLE.key)
    )


def test_all_feeds_reconcile_with_their_logs(spark, folders, tmp_path):
    logs = [
        f"{folders['odd']}/{feed}_messages.parquet"
        for feed in ("soil", "farm", "climate")
    ]
    output = str(tmp_path / "tables")
    feeds.ingest_feeds(spark, *logs, output, str(tmp_path / "checkpoint")).wait()
    counts = collect_rows(feeds.reconcile_feeds(spark, *logs, output))
    assert_same_rows(counts, brute_force.reconcile_feed_counts(folders["odd"]))


def test_failing_output_stops_all_queries(spark, tmp_path):
    messages_df = FolderTopic(
        append_messages(tmp_path / "log", [make_message(1, "x")])
    ).stream(spark)
    table = ensure_table(
        spark, str(tmp_path / "table"), schemas.make_message_table_spec()
    )
    failing_df = messages_df.withColumn(
        "msg_offset", raise_error("no room").cast("bigint")
    )
    outputs = [
        StreamOutput("sound", messages_df, [table.write]),
        StreamOutput("failing", failing_df, [table.write]),
    ]
    job = start(outputs, str(tmp_path / "checkpoint"), every="1 second")
    with pytest.raises(StreamingQueryException, match="no room"):
        job.wait()
    assert not any(query.isActive for query in job.queries)


def test_feed_startup_failure_stops_already_started_feeds(spark, tmp_path):
    log = append_messages(tmp_path / "log", [make_message(1, "x")])
    missing_path = str(tmp_path / "absent")
    output = str(tmp_path / "tables")
    checkpoint = str(tmp_path / "checkpoint")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        feeds.ingest_feeds(
            spark, log, log, missing_path, output, checkpoint, every="1 second"
        )
    assert spark.streams.active == []
