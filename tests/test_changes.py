"""Deduplication of keyed stream updates before the shuffle, in bounded memory."""

import pyarrow as pa

from tests.support import append_messages, make_message
from tilth.sources.tables import Snapshot
from tilth.streaming.changes import _deduplicate_chunks
from tilth.streaming.live_views import track_fertilizer_ranking


def make_change_batch(*rows: tuple) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(list, zip(*rows))), ["key", "version_0", "version_1", "row"]
    )


def test_chunks_are_deduplicated_lazily():
    first = make_change_batch(
        ("a", 2, 0, "x"), ("b", 1, 1, "only"), ("a", 2, 1, "last"), ("a", 1, 9, "y")
    )
    second = make_change_batch(("a", 3, 0, "later"))
    chunks = iter([first, second])
    assert next(_deduplicate_chunks(chunks)) == make_change_batch(
        ("a", 2, 1, "last"), ("b", 1, 1, "only")
    )
    assert list(chunks) == [second]


def test_ranking_uses_latest_update_across_arrow_chunks(
    spark, settings, tmp_path, capsys
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    # Synthetic farm records.
    updates = [
        (1, 90, "Clay"),
        (2, 5, "Silty"),
        (1, 80, "Clay"),
        (3, 7, "Silty"),
        (1, 1, "Clay"),
    ]
    lines = [
        f"F{farm},Rice,1,Drip,{tons},3,4,{soil},Rabi,5" for farm, tons, soil in updates
    ]
    source = append_messages(tmp_path / "log", [make_message(1, "\n".join(lines))])
    output = f"{tmp_path}/top"
    job = track_fertilizer_ranking(spark, source, output, f"{tmp_path}/state")
    job.wait()
    assert Snapshot(spark, output).read().collect() == [("Rice", "Silty", 6.0, 2)]
    job.queries[0].explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "MapInPandas" not in plan
