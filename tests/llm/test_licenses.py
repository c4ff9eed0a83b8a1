"""Tests for licence detection by name matching and by template alignment with diagonal voting."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    index_by_id,
    random_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tilth.llm.license_templates import TEMPLATES
from tilth.llm.licenses import scan_licenses, lcs_length
from tilth.llm.queries import license_findings

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


@given(WORD_LISTS, WORD_LISTS)
def test_lcs_length_matches_reference(template, span):
    lengths = [0] * (len(span) + 1)
    for word in template:
        prev_lengths = list(lengths)
        for i, span_word in enumerate(span):
            lengths[i + 1] = max(
                prev_lengths[i] + (word == span_word), prev_lengths[i + 1], lengths[i]
            )
    assert lcs_length(template, span) == lengths[-1]


def labels(row: dict) -> list[str]:
    return [match["label"] for match in row["matches"]]


def test_distinguishes_each_template_from_similar_licenses(spark):
    cases = [(label, text) for label, texts in TEMPLATES.items() for text in texts]
    rows = [
        (doc_id, f"{random_text(20, doc_id)} {text.upper()} {random_text(9, 0)}")
        for doc_id, (_, text) in enumerate(cases)
    ]
    actual = index_by_id(scan_licenses(table(spark, rows)))
    for doc_id, (label, _) in enumerate(cases):
        end = actual[doc_id]["n_words"] - 9
        assert actual[doc_id]["matches"] == [
            {"start": 20, "end": end, "label": label, "score": 1.0}
        ]


def test_diagonal_voting_tolerates_insertions_and_deletions(spark):
    words = TEMPLATES["mit"][0].split()
    edited = [
        *words[:15],
        "of",
        "Example",
        "Tools",
        *words[15:33],
        *words[35:50],
        "x",
        *words[50:],
    ]
    rows = [
        (0, " ".join(edited)),
        (1, " ".join(words[:25])),
        (2, " ".join(words[35:] + words[:35])),
    ]
    actual = index_by_id(scan_licenses(table(spark, rows)))
    assert [labels(actual[doc_id]) for doc_id in range(3)] == [["mit"], [], []]
    assert 0.9 < actual[0]["matches"][0]["score"] < 1
    assert labels(index_by_id(scan_licenses(table(spark, rows), max_drift=0))[0]) == []


def test_findings_match_reference_for_edge_cases_and_sample_corpus(
    spark, folders, tmp_path
):
    texts = [
        None,
        "",
        "license",
        "MIT-License mit license",
        "mit\u00a0license é",
        "mit_license",
    ]
    texts += [
        "Lesser General Public License, Apache license",
        f"{random_text(100_000, 1)} CC BY-SA 4.0",
    ]
    texts += ["All rights reserved. " * 5000]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (folders["larger"], tmp_path):
        actual = index_by_id(license_findings(spark, data_dir))
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
            row, expected = actual[doc_id], brute_force.find_license_mentions(text)
            assert {name: row[name] for name in expected} == expected
            assert set(row["base_labels"].split(",")) - {""} <= set(
                row["labels"].split(",")
            )
            assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
    expected = ["apache,gpl,lgpl", "cc-by-sa", "all-rights-reserved"]
    assert [actual[doc_id]["labels"] for doc_id in (6, 7, 8)] == expected


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "under the MIT license"),
        (1, "under the MIT license"),
        (1, None),
        (None, "x"),
    ]
    actual = index_by_id(
        scan_licenses(add_conflicting_columns(table(spark, rows), "gram spans matches"))
    )
    assert actual.keys() == {1} and labels(actual[1]) == ["mit"]


def test_empty_input(spark):
    assert scan_licenses(table(spark, [])).collect() == []


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(table(spark, []), {"short": ["too short"]})
