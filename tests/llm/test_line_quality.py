"""Tests for text quality signals, boilerplate removal and quality filtering."""

import duckdb
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    index_by_id,
    random_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tilth.llm.line_quality import evaluate_quality
from tilth.llm.queries import document_quality
from tilth.llm.queries_sql import DOCUMENT_QUALITY
from tilth.operators import lookups

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
FOOTER_TEMPLATE = "Subscribe to our newsletter, issue {}!"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n ",
    "one",
    "a b",
    "a a a a",
    "x y z q x y z",
    "same\nsame\n\n\n same\nsame\r\n \n ",
    "é😀\u00a0b #*$%&|<>\x0bc\x0cd\x1fe",
    random_text(30, 1) + " " + random_text(30, 1),
    random_text(200_000, 2),
    "again and " * 50_000,
]


def assert_signals_match(actual: dict, rows: list[tuple]):
    assert actual.keys() == {row[0] for row in rows}
    for doc_id, text, *_ in rows:
        expected = brute_force.compute_text_signals(text)
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert not (expected["base_failed"] and actual[doc_id]["kept"])


def test_signals_match_reference_for_edge_cases(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    assert_signals_match(
        index_by_id(evaluate_quality(table(spark, rows, SOURCE_DOCUMENT_SCHEMA))), rows
    )


def test_sample_corpus_quality_matches_python_and_sql_references(spark, folders):
    rows = read_stored_rows(folders["larger"], "documents", "doc_id", "text")
    actual = index_by_id(document_quality(spark, folders["larger"]))
    assert_signals_match(actual, rows)
    assert any(row["n_removed_lines"] for row in actual.values())
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folders['larger']}/documents.parquet").create("documents")
        expected = conn.sql(DOCUMENT_QUALITY)
        assert actual == {
            row[0]: dict(zip(expected.columns, row)) for row in expected.fetchall()
        }


def make_site_documents(
    host: str | None, first_id: int, page_count: int
) -> list[tuple]:
    doc_ids = range(first_id, first_id + page_count)
    return [
        (
            doc_id,
            f"{random_text(60, doc_id)}\n---\n{FOOTER_TEMPLATE.format(doc_id)}",
            host,
        )
        for doc_id in doc_ids
    ]


def test_removes_line_only_on_hosts_where_it_is_frequent(spark, monkeypatch):
    rows = (
        make_site_documents("busy", 0, 6)
        + make_site_documents("quiet", 10, 5)
        + make_site_documents(None, 20, 6)
    )
    for broadcast_bytes in (lookups.BROADCAST_BYTES, 0):
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
        actual = index_by_id(
            evaluate_quality(table(spark, rows, SOURCE_DOCUMENT_SCHEMA))
        )
        for doc_id, text, host in rows:
            expected = text if host == "quiet" else f"{random_text(60, doc_id)}\n---"
            assert (actual[doc_id]["clean_text"], actual[doc_id]["kept"]) == (
                expected,
                True,
            )
        assert (actual[0]["n_removed_lines"], actual[0]["n_removed_words"]) == (1, 6)


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_boilerplate_threshold_is_independent_of_host_size(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    menu = random_text(70, 1000)
    notice = random_text(70, 1001)
    texts = [
        f"{menu}\n{random_text(100 if doc_id else 10, doc_id)}" for doc_id in range(6)
    ]
    texts += [f"{notice}\n{random_text(10, doc_id)}" for doc_id in range(6, 11)]
    texts += [random_text(60, doc_id) for doc_id in range(11, 700)]
    rows = [(doc_id, text, "large") for doc_id, text in enumerate(texts)] + [
        (700, texts[0], "small")
    ]
    actual = index_by_id(evaluate_quality(table(spark, rows, SOURCE_DOCUMENT_SCHEMA)))
    expected = [text.removeprefix(f"{menu}\n") for text in texts] + [texts[0]]
    assert [actual[doc_id]["clean_text"] for doc_id in range(701)] == expected
    assert [doc_id for doc_id, row in actual.items() if row["depleted"]] == [0]


def test_rejects_document_that_is_mostly_boilerplate(spark):
    menu = random_text(70, 99)
    rows = [
        (doc_id, f"{menu}\n{random_text(100 if doc_id else 10, doc_id)}", "shop")
        for doc_id in range(7)
    ]
    actual = index_by_id(evaluate_quality(table(spark, rows, SOURCE_DOCUMENT_SCHEMA)))
    assert [doc_id for doc_id, row in actual.items() if not row["kept"]] == [0]
    assert actual[0]["depleted"] and not actual[0]["base_failed"]


def test_duplicate_texts_and_rows_are_not_treated_as_boilerplate(spark):
    text = random_text(60, 1)
    rows = [(doc_id, text, "mirror") for doc_id in [*range(20), 3, 3, None]]
    actual = evaluate_quality(table(spark, rows, SOURCE_DOCUMENT_SCHEMA)).collect()
    assert [(row.clean_text, row.kept) for row in actual] == [(text, True)] * len(rows)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    df = add_conflicting_columns(
        table(spark, make_site_documents("a", 0, 6), SOURCE_DOCUMENT_SCHEMA),
        "kept host_key boilerplate count",
    )
    actual = index_by_id(evaluate_quality(df))[0]
    assert (actual["kept"], actual["n_removed_lines"]) == (True, 1)
    assert {actual[name] for name in ("host_key", "boilerplate", "row", "a.b")} == {
        "clash"
    }


def test_empty_input(spark):
    assert evaluate_quality(table(spark, [], SOURCE_DOCUMENT_SCHEMA)).collect() == []
