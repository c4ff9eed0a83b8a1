"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from tests.llm import brute_force
from tests.llm.support import (
    index_by_id,
    random_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tilth.llm.personal_data import entity_spans
from tilth.llm.queries import personal_data_spans
from tilth.llm.sanitisation import DisclosurePolicy, sanitise
from tilth.operators import lookups

EMAIL_ADDRESS = "jo@mail.example"

# Each filler word in these texts occurs only once, so require terms to appear in at least two texts.
MIN_TWO_TEXTS_POLICY = DisclosurePolicy(min_texts=2)


def test_spans_match_reference_patterns_on_fuzzed_texts(spark):
    parts = [
        "4111111111111111",
        "4111-1111 1111",
        "+1 (555) 555-0100",
        "10.0.0.1",
        "256",
        "0007",
    ]
    parts += [
        EMAIL_ADDRESS,
        "a",
        "_",
        "@",
        ".",
        "-",
        "+",
        " ",
        "1",
        "é",
        "😀",
        "\n",
        "b.c",
    ]
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(14)))) for i in range(4000)]
    actual = index_by_id(
        table(spark, rows).withColumn("spans", entity_spans(col("text")))
    )
    for doc_id, text in rows:
        spans = actual[doc_id]["spans"]
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans
        ] == brute_force.find_pii_spans(text)
        assert all(
            text.encode()[s["byte_start"] : s["byte_end"]] == s["value"].encode()
            for s in spans
        )


def test_sample_corpus_digests_match_brute_force(spark, folders):
    actual = index_by_id(personal_data_spans(spark, folders["larger"]))
    rows = read_stored_rows(folders["larger"], "documents", "doc_id", "text")
    terms = brute_force.find_disclosing_terms(
        rows, max_disclosure=0.9, context_bytes=60
    )
    assert any(terms.values())
    for doc_id, text in rows:
        row, spans = actual[doc_id], brute_force.find_pii_spans(text)
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == brute_force.sha256(",".join(serialised_spans))
        all_spans = sorted(
            brute_force.find_protected_entities(text) + terms[doc_id],
            key=lambda s: s[1],
        )
        assert row["spans"] == ",".join(":".join(map(str, span)) for span in all_spans)
        for kind in brute_force.PII_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def make_email_corpus() -> list[tuple]:
    """Build 100 documents, three with the email address. Quimby and Zzyzx occur only among those three."""
    email_rows = [
        (
            0,
            f"Write to Quimby at {EMAIL_ADDRESS} in Zzyzx. {random_text(60, 1000)} QUIMBY",
        ),
        (1, f"😀 Quimby of Zzyzx: write to {EMAIL_ADDRESS}, once"),
        (2, f"Zzyzx {random_text(60, 1001)} {EMAIL_ADDRESS}"),
    ]
    return email_rows + [
        (i, f"Write to us for a quote, number {i}") for i in range(3, 100)
    ]


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_disclosing_terms_are_generalised_or_redacted(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    actual = index_by_id(
        sanitise(table(spark, make_email_corpus()), MIN_TWO_TEXTS_POLICY)
    )
    assert [actual[doc_id]["sanitised_text"] for doc_id in range(3)] == [
        f"Write to qu* at [EMAIL] in [REDACTED]. {random_text(60, 1000)} qu*",
        "😀 qu* of [REDACTED]: write to [EMAIL], once",
        f"[REDACTED] {random_text(60, 1001)} [EMAIL]",
    ]
    assert actual[1]["spans"][0] == {
        "kind": "term",
        "start": 2,
        "end": 8,
        "replacement": "qu*",
    }
    assert all(
        actual[doc_id]["sanitised_text"] == text
        for doc_id, text in make_email_corpus()[3:]
    )


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_recurring_term_discloses_entity_at_any_distance(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    body = random_text(60, 1)
    expected = {
        f"Quimby\n{body}\n{EMAIL_ADDRESS}": f"qu*\n{body}\n[EMAIL]",
        f"Quimby once\n{body}\n{EMAIL_ADDRESS}": f"qu* once\n{body}\n[EMAIL]",
        f"10.0.0.1, 10.0.0.2 {body} 山田": f"[IP], [IP] {body} [REDACTED]",
        f"山田 {body} 10.0.0.2, 10.0.0.1": f"[REDACTED] {body} [IP], [IP]",
    }
    rows = list(enumerate([*expected] * 2)) + [
        (i, f"{body} quote {i}") for i in range(8, 100)
    ]
    terms = brute_force.find_disclosing_terms(
        rows, max_disclosure=0.9, context_bytes=60
    )
    actual = sanitise(table(spark, rows * 2)).collect()
    assert len(actual) == 2 * len(rows)
    for row in actual:
        assert row.sanitised_text == expected.get(row.text, row.text)
        assert [span[:3] for span in row.spans if span.kind == "term"] == terms[
            row.doc_id
        ]


def test_threshold_applies_to_ratio_of_mutual_information_to_information_content(spark):
    rows = make_email_corpus() + [
        (100, "Quimby without any address"),
        (101, "Quimby again"),
    ]
    disclosure = math.log((2 / 4) / (3 / 102)) / -math.log(3 / 102)
    for threshold, should_mask in (
        (disclosure - 0.001, True),
        (disclosure + 0.001, False),
    ):
        actual = index_by_id(
            sanitise(table(spark, rows), DisclosurePolicy(max_disclosure=threshold))
        )
        assert ("Quimby" not in actual[1]["sanitised_text"]) == should_mask
        assert actual[100]["spans"] == []


def test_generalises_terms_with_custom_taxonomy(spark):
    policy = replace(
        MIN_TWO_TEXTS_POLICY,
        generalise=lambda term: when(term.isin("quimby", "us"), "someone"),
    )
    actual = index_by_id(sanitise(table(spark, make_email_corpus()), policy))
    assert (
        actual[1]["sanitised_text"]
        == "😀 someone of [REDACTED]: write to [EMAIL], once"
    )


def test_masks_pii_in_runs_of_adjacent_numbers(spark):
    expected = {
        "pay 4111111111111111 5555555555554444 now": "pay [CARD_RUN] now",
        "pay 4111 1111 1111 1111 12/29": "pay [CARD_RUN]/29",
        "from 10.0.0.1 4111111111111111.": "from [IP].",
        "call +1 (555) 555-0100 192.0.2.17 now": "call [PHONE_RUN] now",
        "order 4111111111111112 4111111111111113": "order 4111111111111112 4111111111111113",
        "rows 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15": "rows 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15",
    }
    entities_only_policy = DisclosurePolicy(min_texts=len(expected))
    actual = sanitise(
        table(spark, list(enumerate(expected))), entities_only_policy
    ).collect()
    assert {row.text: row.sanitised_text for row in actual} == expected


def test_edge_case_rows(spark):
    expected = {
        None: None,
        "": "",
        f"copy beside {EMAIL_ADDRESS}": "copy beside [EMAIL]",
        "call +378282246310005 now": "call [PHONE] now",
        "10.0.0.1@a.b é 1.2.3.4": "[EMAIL] é [IP]",
        "a" * 200_000 + " @ " + "1" * 200_000: "a" * 200_000 + " @ " + "1" * 200_000,
        "é 10.1.1.1, " * 20_000: "é [IP], " * 20_000,
    }
    rows = [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    documents_df = add_conflicting_columns(
        table(spark, rows), "spans revealing text_key"
    )
    actual = sanitise(documents_df, MIN_TWO_TEXTS_POLICY).collect()
    assert len(actual) == len(rows)
    assert all(row.sanitised_text == expected[row.text] for row in actual)


def test_empty_input(spark):
    assert sanitise(table(spark, [])).collect() == []
