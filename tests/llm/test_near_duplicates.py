"""Tests for SuperMinHash signatures, connected components and near-duplicate detection."""

import random
import tracemalloc

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    index_by_id,
    random_words,
    random_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tilth.llm import near_duplicates as module
from tilth.llm import superminhash
from tilth.llm.components import connected_components
from tilth.llm.hashing import GOLDEN_RATIO, splitmix64_mix
from tilth.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tilth.llm.queries import near_duplicates
from tilth.llm.superminhash import UNSET, compute_signatures


def reference_signature(elements: np.ndarray, num_slots: int) -> list[int]:
    """Compute a signature from each element's full permutation, without early stopping."""
    signature = [int(UNSET)] * num_slots
    for element in elements:
        hashes = splitmix64_mix(
            element + GOLDEN_RATIO * np.arange(1, num_slots + 1, dtype=np.uint64)
        )
        order = list(range(num_slots))
        for rank, hash_value in enumerate(hashes.tolist()):
            swap_index = rank + ((hash_value >> 32) * (num_slots - rank) >> 32)
            order[rank], order[swap_index] = order[swap_index], order[rank]
            signature[order[rank]] = min(
                signature[order[rank]], (rank << 32) + (hash_value & 0xFFFFFFFF)
            )
    return signature


@pytest.mark.parametrize("per_pass", [superminhash.ELEMENTS_PER_PASS, 7, 1])
def test_early_stopping_does_not_change_signatures(monkeypatch, per_pass):
    monkeypatch.setattr(superminhash, "ELEMENTS_PER_PASS", per_pass)
    rng = np.random.default_rng(1)
    sets = [
        rng.integers(0, 1 << 63, size, dtype=np.uint64) for size in (0, 1, 3, 40, 500)
    ]
    assert compute_signatures(sets, 24).tolist() == [
        reference_signature(elements, 24) for elements in sets
    ]


def test_signature_peak_memory_is_bounded_for_large_set():
    elements = splitmix64_mix(np.arange(3_000_000, dtype=np.uint64))
    tracemalloc.start()
    compute_signatures([elements], 240)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 5 * elements.nbytes


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(2)
    num_slots = 120
    estimates = []
    for _ in range(400):
        union = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
        first, second = compute_signatures([union[:45], union[15:]], num_slots)
        estimates.append((first == second).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.7 * 0.25 / num_slots


@pytest.mark.parametrize("shape", ["path", "random", "hub"])
def test_connected_components_match_label_propagation(spark, shape):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 200)
    edges = {
        "path": list(zip(nodes, nodes[1:])),
        "random": [tuple(rng.sample(nodes, 2)) for _ in range(120)],
        "hub": [(max(nodes), node) for node in nodes if node < max(nodes)] * 2,
    }[shape]
    components_df = connected_components(
        table(spark, [*edges, (900, 900), (901, None)], "a long, b long")
    )
    assert dict(components_df.collect()) == brute_force.components(
        {n for e in edges for n in e}, edges
    )


def make_near_duplicates(count: int, seed: int) -> list[str]:
    """Generate texts by lightly editing earlier ones, so similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    texts = [random_words(80, seed)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("width", "block"), [(2, 256), (5, 256), (2, 3)])
def test_groups_match_all_pairs_comparison(spark, monkeypatch, width, block):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "SHINGLES_PER_PRODUCT", 10 * block)
    shared_passage_texts = [
        f"{random_text(100, 7)} {random_text(8 + i, 1000 + i)}" for i in range(30)
    ]
    texts = (
        make_near_duplicates(150, 4)
        + make_near_duplicates(20, 5)
        + shared_passage_texts
    )
    rows = list(zip(random.Random(6).sample(range(-300, 300), len(texts)), texts))
    actual = index_by_id(
        near_duplicate_groups(table(spark, rows), SimilarityConfig(width))
    )
    assert actual == brute_force.find_near_duplicate_groups(rows, width)


def test_widely_shared_passage_requires_no_comparisons(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 10)
    rows = [
        (i, f"{random_text(100, 7)} {random_text(20, 1000 + i)}".encode())
        for i in range(60)
    ]
    members_df = table(
        spark, [(1, i, i) for i in range(60)], "bucket long, doc_id long, group long"
    )
    texts_df = table(spark, rows, "doc_id long, text binary")
    cells_df = module._assign_cross_group_cells(
        members_df.selectExpr("*", "1 AS weight"), texts_df, SimilarityConfig(2)
    )
    assert cells_df.count() == 0


@pytest.mark.parametrize("weight", [1, 8])
def test_large_bucket_is_split_into_cells_of_bounded_weight(spark, weight):
    members_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0L AS pivot", f"{weight} AS weight"
    )
    sizes = [
        size
        for _, size in module._assign_pivot_cells(members_df)
        .groupBy("cell")
        .count()
        .collect()
    ]
    assert weight * max(sizes) < 2 * module.BLOCK
    assert sum(sizes) == 19_999 + len(sizes)


def test_sample_corpus_groups_match_brute_force(spark, folders):
    rows = read_stored_rows(folders["larger"], "documents", "doc_id", "text")
    actual = index_by_id(near_duplicates(spark, folders["larger"]))
    assert actual == brute_force.find_near_duplicate_groups(rows, 2)


def test_edge_case_rows(spark):
    long_doc_words = random_words(100_000, 8)
    texts = [
        None,
        "",
        " \n",
        "",
        "Solo",
        "sOLO\t",
        "É x",
        "é x",
        "a b c d e f",
        "a b c d e",
    ]
    rows = list(
        enumerate([*texts, " ".join(long_doc_words), " ".join(long_doc_words[5000:])])
    )
    null_or_duplicate_id_rows = [
        (None, "solo"),
        (4, "Solo"),
        (4, "A lesser text"),
        (4, None),
    ]
    documents_df = add_conflicting_columns(
        table(spark, rows + null_or_duplicate_id_rows), "kept count bucket group"
    )
    actual = index_by_id(near_duplicate_groups(documents_df, SimilarityConfig(2)))
    assert actual == brute_force.find_near_duplicate_groups(rows, 2)
    assert [doc_id for doc_id in sorted(actual) if not actual[doc_id]["kept"]] == [
        5,
        9,
        11,
    ]

    deduplicated = index_by_id(drop_near_duplicates(documents_df, SimilarityConfig(2)))
    assert deduplicated.keys() == set(range(12)) - {5, 9, 11}
    assert (deduplicated[4]["text"], deduplicated[4]["kept"]) == ("Solo", "clash")


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
