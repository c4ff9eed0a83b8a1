"""End-to-end tests for the corpus pipeline. The email address is synthetic."""

import re

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.support import index_by_id, random_text, table, add_conflicting_columns
from tests.support import get_query_plan
from tilth import workspace
from tilth.llm import queries
from tilth.llm.corpus import DOCUMENT_COLUMNS
from tilth.llm.pieces import decode_pieces

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text(20, 500)
LETTER_TEXT = f"{random_text(100, 13)} {random_text(12, 0)}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = {
        doc_id: f"{random_text(100, doc_id)}\nShare this page" for doc_id in range(7)
    }
    texts[10] = "too short"
    texts[11] = f"{random_text(100, 0)} extra"
    texts[12] = f"{random_text(100, 12)} {BENCHMARK_ITEM}"
    texts[13] = f"{LETTER_TEXT} Ottoline jo@mail.example"
    rows = [(doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()]
    path = tmp_path_factory.mktemp("corpus")
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{path}/documents.parquet")
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    actual = index_by_id(
        result_df.withColumn("decoded", decode_pieces(col("piece_ids")))
    )
    expected = {doc_id: random_text(100, doc_id) for doc_id in range(7)} | {
        13: f"{LETTER_TEXT} [REDACTED] [EMAIL]"
    }
    assert {doc_id: row["decoded"] for doc_id, row in actual.items()} == expected
    assert all(
        row["n_chars"] == len(row["text"]) and row["round_trip"]
        for row in actual.values()
    )


@pytest.mark.parametrize(
    ("stage", "survivors"),
    list(zip((stage for _, stage in corpus_pipeline.STAGES), (4, 4, 6, 6, 6))),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, stage, survivors
):
    text = random_text(60, 1)
    rows = [(1, text, None, None, None)] * 2 + [
        (None, text, "en", "a", 0),
        (2, None, None, None, None),
    ]
    rows += [(3, "", "", "", 0), (4, random_text(50_000, 2), "en", "a", 1)]
    documents_df = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "kept clean_text contaminated spans score"
    )
    result_df = stage(spark, documents_df, folder)
    assert len(result_df.collect()) == survivors
    assert result_df.columns[:5] == DOCUMENT_COLUMNS
    assert len(result_df.columns) == 5 or stage is corpus_pipeline.tokenise
    assert stage(spark, table(spark, [], DOCUMENT_SCHEMA), folder).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.document_quality,
        queries.url_verdicts,
        queries.benchmark_contamination,
        queries.personal_data_spans,
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, folders, monkeypatch, query
):
    plans = []

    def capture_plan(func):
        def wrapper(df, *args):
            plans.append(get_query_plan(df))
            return func(df, *args)

        return wrapper

    for target, eager_func_name in [
        (type(spark.range(0)), "checkpoint"),
        (workspace, "_write_and_read"),
    ]:
        monkeypatch.setattr(
            target, eager_func_name, capture_plan(getattr(target, eager_func_name))
        )
    plans.append(get_query_plan(query(spark, folders["sample"])))
    assert len(plans) > 1
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )
