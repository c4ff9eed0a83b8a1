"""Tests for prefix doubling and byte-level exact substring deduplication."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    index_by_id,
    random_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tilth.llm import repeated_spans as module
from tilth.llm.prefix_doubling import iter_doubling_rounds, rerank
from tilth.llm.queries import repeated_passages
from tilth.llm.repeated_spans import remove_repeated_spans
from tilth.workspace import pin

SUFFIX_SCHEMA = "position long, letter string, reach int, offset int"


def test_each_round_ranks_suffixes_by_doubled_prefix_length(spark):
    text = "abracadabra-abracadabra-banana"
    letters_df = table(spark, [(i, c, 1, 1) for i, c in enumerate(text)], SUFFIX_SCHEMA)
    rounds = list(
        iter_doubling_rounds(pin(rerank(letters_df, ["letter"]).where("tied")), 8, pin)
    )
    assert len(rounds) == 3
    for prefix_length, round_df in zip((2, 4, 8), rounds):
        prefixes = [
            text[i : i + prefix_length] for i in range(len(text) - prefix_length + 1)
        ]
        tied_ranks = {
            i: prefixes.index(p)
            for i, p in enumerate(prefixes)
            if prefixes.count(p) > 1
        }
        assert dict(round_df.select("position", "rank").collect()) == tied_ranks


def collect_removed_spans(df) -> dict:
    return {
        doc_id: (
            [(span["start"], span["end"]) for span in row["spans"]],
            row["kept_bytes"],
        )
        for doc_id, row in index_by_id(df).items()
    }


def make_overlapping_texts(
    count: int, alphabet: str, max_span_length: int
) -> list[tuple]:
    """Generate (doc_id, text) rows that mix random characters with substrings of earlier texts."""
    rng, texts = random.Random(count), []
    pool = "".join(rng.choices(alphabet, k=max_span_length))
    for _ in range(count):
        text = ""
        for _ in range(rng.randint(0, 6)):
            start = rng.randrange(len(pool))
            text += pool[start : start + rng.randint(1, max_span_length)]
            text += "".join(rng.choices(alphabet, k=rng.randint(0, 5)))
        texts.append(text)
        pool += text
    return list(zip(rng.sample(range(-(1 << 61), 1 << 61), count), texts))


@pytest.mark.parametrize(
    ("length", "alphabet", "frequent"),
    [(100, "abcdé😀 ", 10_000), (17, "ab", 10_000), (32, "abc", 3)],
)
def test_removed_spans_match_sliding_window_scan(
    spark, monkeypatch, length, alphabet, frequent
):
    monkeypatch.setattr(module, "FREQUENT_SEED", frequent)
    monkeypatch.setattr(module, "PROBE_STEP", 2)
    rows = make_overlapping_texts(150, alphabet, 3 * length)
    actual = collect_removed_spans(remove_repeated_spans(table(spark, rows), length))
    assert actual == brute_force.repeated_spans(rows, length)


def test_edge_case_rows(spark):
    passage = random_text(40, 1)
    texts = [
        None,
        "",
        "x" * 100,
        "y" * 101,
        "ab" * 500,
        passage[:99],
        passage[:100],
        passage[:100],
    ]
    texts += [passage[:60], passage[60:130], random_text(60_000, 2) * 2, "z" * 30_000]
    rows = list(enumerate(texts))
    null_or_duplicate_id_rows = [(None, "x" * 200), (2, "x" * 100), (2, "a"), (2, None)]
    documents_df = add_conflicting_columns(
        table(spark, rows + null_or_duplicate_id_rows), "number position rank spans"
    )
    actual = collect_removed_spans(remove_repeated_spans(documents_df))
    assert actual == brute_force.repeated_spans(rows, 100)
    assert [actual[doc_id][0] for doc_id in (2, 3, 6, 7, 9)] == [
        [],
        [(1, 101)],
        [],
        [(0, 100)],
        [],
    ]


def test_sample_corpus_digests_match_brute_force(spark, folders):
    rows = read_stored_rows(folders["larger"], "documents", "doc_id", "text")
    expected = {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": len(kept_bytes) + sum(end - start for start, end in spans),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": brute_force.sha256(kept_bytes),
        }
        for doc_id, (spans, kept_bytes) in brute_force.repeated_spans(rows, 100).items()
    }
    assert index_by_id(repeated_passages(spark, folders["larger"])) == expected


def test_empty_input(spark):
    assert remove_repeated_spans(table(spark, [])).collect() == []


def test_rejects_span_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_spans(table(spark, []), 5)
