"""Tests for tables, reports, files and connectors. URIs and file contents are synthetic."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.made_up import EDGE_CASE_NAMES
from tests.support import make_df, get_query_plan
from tilth import workspace
from tilth.jobs.soil_preparation import prepare_soil_files
from tilth.records import FARM_LAYOUT
from tilth.sources import tables
from tilth.sources.delimited import (
    read_delimited,
    read_export,
    read_lines,
    write_export,
)
from tilth.sources.folders import HadoopPath, PartitionedFolder
from tilth.sources.reports import (
    get_latest_report_path,
    publish_report,
    replace_exports,
)
from tilth.sources.schemas import FARM_TABLE, TableSpec
from tilth.sources.tables import Snapshot, ensure_table, open_table
from tilth.sources.topics import from_kafka_records, open_topic

FIELDS = {"name": "string", "version": "int", "amount": "double"}
UNKEYED_SPEC = TableSpec(FIELDS)
KEYED_SPEC = TableSpec(FIELDS, key=["name"], version=["version"])


def rows(spark, *values):
    return make_df(spark, values, **FIELDS)


def fail(path):
    Path(path).mkdir(parents=True)
    raise OSError("no room")


def test_writes_are_idempotent_per_tag(spark, tmp_path):
    table = ensure_table(spark, str(tmp_path), UNKEYED_SPEC)
    assert table.read().dtypes == list(FIELDS.items())
    for tag in ("batch-1", "batch-1", "batch-11", "1"):
        table.write(rows(spark, (tag, 1, None)), tag)
    reopened = ensure_table(spark, str(tmp_path), UNKEYED_SPEC)
    assert sorted(row.name for row in reopened.read().collect()) == [
        "1",
        "batch-1",
        "batch-11",
    ]


def test_ensure_table_rejects_schema_mismatch(spark, tmp_path):
    ensure_table(spark, str(tmp_path), UNKEYED_SPEC)
    with pytest.raises(ValueError, match="holds"):
        ensure_table(spark, str(tmp_path), TableSpec({"name": "int"}))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(tmp_path), UNKEYED_SPEC).read()


@pytest.mark.parametrize("small_update_share", [0, 100])
def test_upsert_keeps_highest_version_across_compactions(
    spark, tmp_path, monkeypatch, small_update_share
):
    monkeypatch.setattr(tables, "MERGE_AFTER_PARTS", 3)
    monkeypatch.setattr(tables, "SMALL_UPDATE_SHARE", small_update_share)
    table = ensure_table(spark, str(tmp_path), KEYED_SPEC)
    batches = [
        [("a", 5, 1.0), ("b", 1, 1.0), ("b", 2, 2.0)],
        [("a", 4, 9.0)],
        [("b", 3, None)],
        [("c", 1, 3.0), ("a", 1, 9.0)],
        [("c", 2, 4.0)],
    ]
    for batch_id, batch in enumerate(batches):
        table.write(rows(spark, *batch), f"batch-{batch_id}")
        latest_by_key = {
            row[0]: row for row in sorted(sum(batches[: batch_id + 1], []))
        }
        assert sorted(table.read().collect()) == list(latest_by_key.values())

    tags = {part.tag for part in table.folder.parts()}
    assert "batch-1" not in tags
    assert ("batch-0" in tags) == bool(small_update_share)


def test_compacted_parts_stay_superseded_after_recompaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_AFTER_PARTS", 3)
    monkeypatch.setattr(tables, "SMALL_UPDATE_SHARE", 100)
    for version in range(1, 5):
        table = ensure_table(spark, str(tmp_path), KEYED_SPEC)
        table.write(rows(spark, ("a", version, None)), f"run-{version}")
    assert table.read().collect() == [("a", 4, None)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_reading_small_update_does_not_shuffle_unchanged_keys(spark, tmp_path):
    table = ensure_table(spark, str(tmp_path), KEYED_SPEC)
    base_df = spark.range(20_000).selectExpr(
        "string(id) AS name", "1 AS version", "sqrt(id) amount"
    )
    table.write(base_df, "many")
    table.write(rows(spark, ("4", 2, None), ("9", 0, None), ("new", 0, 1.0)), "few")
    assert "LeftAnti" in get_query_plan(table.read())
    assert table.read().count() == 20_001
    upserted_df = table.read().where("name IN ('4', '9', 'new')")
    assert sorted(upserted_df.collect()) == [
        ("4", 2, None),
        ("9", 1, 3.0),
        ("new", 0, 1.0),
    ]


def test_snapshot_retention_deletes_only_its_own_versions(spark, tmp_path):
    Snapshot(spark, str(tmp_path)).write(rows(spark, ("earlier run", 0, None)))
    snapshot = Snapshot(spark, str(tmp_path), keep=2)
    for version in range(1, 5):
        snapshot.write(rows(spark, ("this run", version, None)))
    assert snapshot.read().collect() == [("this run", 4, None)]
    assert [
        part.number for part in PartitionedFolder(spark, str(tmp_path)).parts()
    ] == [4, 3, 0]


def test_publish_report_is_atomic(spark, tmp_path):
    def make_writers(version):
        return {"figures": rows(spark, ("a", version, None)).write.parquet}

    report_dir = str(tmp_path)
    publish_report(spark, report_dir, make_writers(1))
    second_path = publish_report(spark, report_dir, make_writers(2))
    with pytest.raises(OSError, match="no room"):
        publish_report(spark, report_dir, {**make_writers(3), "broken": fail})
    assert get_latest_report_path(spark, report_dir) == second_path
    assert len(list(tmp_path.iterdir())) == 2
    assert spark.read.parquet(f"{second_path}/figures").collect() == [("a", 2, None)]


def test_rerun_replaces_both_exports_and_archives_previous_versions(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    for crop in ("tea", "oat"):
        (tmp_path / f"{crop}.csv").write_text(f"header\n1;2;3;20,5;60;7;90;{crop}\n")
        prepare_soil_files(spark, str(tmp_path / f"{crop}.csv"), output_dir)
    with pytest.raises(OSError, match="no room"):
        replace_exports(spark, output_dir, {"cleaned": fail})
    for export in ("cleaned", "outlier_free"):
        for path, crop in [(export, "oat"), (f"superseded/*/{export}", "tea")]:
            export_df = spark.read.csv(f"{output_dir}/{path}", sep=";", header=True)
            assert export_df.select("label").collect() == [(crop,)]


def test_writer_lists_directory_only_once(spark, tmp_path):
    class NoListingFileSystem:
        def __getattr__(self, name):
            assert name not in ("globStatus", "listStatus")
            return getattr(original_fs, name)

    table = ensure_table(spark, str(tmp_path), KEYED_SPEC)
    original_fs, table.folder._files = table.folder._files, NoListingFileSystem()
    for version in (1, 2, 2):
        table.write(rows(spark, ("a", version, None)), f"batch-{version}")
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_plain_parquet_table_preserves_schema_and_recovers_partial_write(
    spark, tmp_path, monkeypatch
):
    def move_and_fail(source, target):
        original_move(source, target)
        if target.endswith(".parquet"):
            raise OSError("no room")

    path = str(tmp_path / "table")
    original_move = HadoopPath.move_to
    rows(spark, ("old", 1, 1.0)).drop("version").write.parquet(path)
    batch_df = rows(spark, ("a", 1, 2.0), ("b", 1, 3.0)).repartitionByRange(2, "name")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="no room"):
        patch.setattr(HadoopPath, "move_to", move_and_fail)
        ensure_table(spark, path, UNKEYED_SPEC).write(batch_df, "batch-1")
    for _ in range(2):
        ensure_table(spark, path, UNKEYED_SPEC).write(batch_df, "batch-1")
    assert sorted(spark.read.parquet(path).collect()) == [
        ("a", 2.0),
        ("b", 3.0),
        ("old", 1.0),
    ]
    with pytest.raises(ValueError, match="overwrite"):
        ensure_table(spark, path, KEYED_SPEC)


def test_export_round_trip_is_lossless(spark, tmp_path):
    labels = [
        *EDGE_CASE_NAMES[1:],
        ' a;"b" ',
        "line\nbreak",
        "return\r",
        "\\",
        "#note",
        "\t",
        "null",
    ]
    values = [(label, -(2**31) + i, 0.1 * i - 1e-300) for i, label in enumerate(labels)]
    write_export(rows(spark, *values, (None, None, None)), str(tmp_path / "export"))
    actual = read_export(spark, str(tmp_path / "export"), FIELDS).collect()
    assert set(map(tuple, actual)) == {*values, (None, None, None)}


def test_read_lines_skips_header_of_each_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'N;label\r\n1; "x;y" \r\n2;"open\r\n')
    (tmp_path / "b.csv").write_bytes(b"N;label\n3;a\\b,c\nN;label\n#4")
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == [
        ("a.csv", '1; "x;y" '),
        ("a.csv", '2;"open'),
        ("b.csv", "#4"),
        ("b.csv", "3;a\\b,c"),
        ("b.csv", "N;label"),
    ]


def test_read_delimited_infers_narrowest_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text('N;p.h;label;none\n1; 6.5; "a;b";\nNA;7;3;null\n')
    df = read_delimited(spark, str(tmp_path))
    assert (
        df.schema.simpleString()
        == "struct<N:bigint,p.h:double,label:string,none:bigint>"
    )
    assert df.collect() == [(1, 6.5, "a;b", None), (None, 7.0, "3", None)]


def test_kafka_topic_reads_from_earliest_offset_and_tolerates_data_loss():
    topic = open_topic("kafka://one:9092,two:9092/soil?maxOffsetsPerTrigger=500")
    assert (
        topic.read_options().items()
        >= {
            "kafka.bootstrap.servers": "one:9092,two:9092",
            "subscribe": "soil",
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": "500",
        }.items()
    )
    assert topic.write_options()["topic"] == "soil"


def test_converts_kafka_records_to_messages_with_utc_timestamps(spark):
    broker_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    records_df = spark.createDataFrame(
        [(b"1;2", "soil", 3, 7, broker_time.replace(tzinfo=UTC))],
        "value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert from_kafka_records(records_df).collect() == [
        (3, 7, "soil", broker_time, b"1;2")
    ]


def test_cassandra_table_defines_primary_key_deduplicates_and_sets_writetime(spark):
    table = open_table(spark, "cassandra://store.fields.farms", FARM_TABLE)
    ddl = table.definition()
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS store.fields.farms (")
    assert "(farm_id) TBLPROPERTIES (clustering_key='crop_type.asc,season.asc')" in ddl

    key = {"farm_id": "F1", "crop_type": "Rice", "season": "Rabi"}
    records = [
        {**key, "yield_tons": day, "broker_time": datetime(2024, 1, day)}
        for day in (2, 1)
    ]
    prepared_df, options = table.prepare(make_df(spark, records, **FARM_TABLE.fields))
    writetime_us = datetime(2024, 1, 2, tzinfo=UTC).timestamp() * 1e6
    assert prepared_df.select("yield_tons", options["writetime"]).collect() == [
        (2.0, writetime_us)
    ]


def test_cassandra_write_omits_unset_seq_and_columns_missing_from_target(spark):
    df = make_df(spark, [{"farm_id": "F1"}], **FARM_TABLE.fields).drop("seq")
    table = open_table(spark, "cassandra://store.fields.farms", FARM_TABLE)
    assert table.prepare(df)[0].columns == [*df.columns, "write_time"]

    table.spark = SimpleNamespace(
        sql=lambda _: None, table=lambda _: df.select(FARM_LAYOUT.names)
    )
    table.create()
    assert table.prepare(df)[0].columns == [*FARM_LAYOUT.names, "write_time"]
    assert table.read().dtypes == list(FARM_TABLE.fields.items())


def test_intermediate_results_are_stored_in_shared_folder(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_CONF_KEY)
    assert all(
        shared_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )
    assert workspace.pin(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_batch_job_cleans_up_only_its_own_intermediate_tables(spark):
    def materialize_table() -> Path:
        file = workspace.materialize(spark.range(3)).inputFiles()[0]
        return Path(urlsplit(file).path)

    existing_file = materialize_table()
    with workspace.batch_job():
        job_files = [
            materialize_table(),
            *workspace.run_in_parallel(spark, [materialize_table]),
        ]
    assert [
        file.exists() for file in (existing_file, *job_files, materialize_table())
    ] == [True, False, False, True]


def test_self_contained_query_cleans_up_intermediate_tables(spark):
    files = []

    @workspace.self_contained
    def query(num_rows: int):
        df = workspace.materialize(spark.range(num_rows))
        files.extend(Path(urlsplit(file).path) for file in df.inputFiles())
        return df

    assert query(3).count() == 3
    assert files and not any(file.exists() for file in files)


def test_missing_shared_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_CONF_KEY):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
