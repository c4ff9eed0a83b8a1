"""Tests for toxicity classifier chains. Synthetic marker words stand in for abusive language."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import index_by_id, random_text, table, add_conflicting_columns
from tilth.llm import toxicity
from tilth.llm.corpus import read_table
from tilth.llm.queries import toxicity_scores
from tilth.llm.toxicity import fit_chain
from tilth.workspace import pin

LABEL_SCHEMA = "doc_id long, insult int, threat int, severe int"
CATEGORIES = ["insult", "threat", "severe"]


def make_labelled_corpus(count: int) -> tuple[list[tuple], list[tuple]]:
    """Generate texts and labels, where ``severe`` requires at least one insult and one threat."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(count):
        insults = rng.sample(
            ["gnarl", "blurt", "snarf", "grolk"], rng.choice([0, 0, 1, 4])
        )
        threats = rng.sample(
            ["zonk", "thwap", "klomp", "vroom"], rng.choice([0, 0, 1, 4])
        )
        texts.append((doc_id, " ".join([random_text(20, doc_id), *insults, *threats])))
        labels.append(
            (doc_id, *(int(bool(x)) for x in (insults, threats, insults and threats)))
        )
    return texts, labels


def count_misclassified(
    chain, spark, texts: list[tuple], labels: list[tuple], category: str
) -> int:
    scored = index_by_id(chain.score(table(spark, texts)))
    label_index = CATEGORIES.index(category) + 1
    return sum(
        (scored[row[0]]["probabilities"][category] > 0.5) != row[label_index]
        for row in labels
    )


def test_chain_predicts_category_that_word_features_alone_cannot(spark):
    texts, labels = make_labelled_corpus(900)
    training = table(spark, texts), table(spark, labels[:600], LABEL_SCHEMA)
    held_out = texts[600:], labels[600:]
    chain = fit_chain(*training, CATEGORIES)
    assert [
        count_misclassified(chain, spark, *held_out, category)
        for category in CATEGORIES
    ] == [0, 0, 0]
    assert (
        count_misclassified(
            fit_chain(*training, ["severe"]), spark, *held_out, "severe"
        )
        > 10
    )


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    def predict_out_of_fold(df) -> dict:
        links = toxicity._fit_links(df, 0, [0, 1, 2])
        return dict(
            toxicity._with_out_of_fold_predictions(df, links)
            .select("draw", "earlier")
            .collect()
        )

    texts, labels = make_labelled_corpus(300)
    examples_df = pin(
        toxicity._examples(
            table(spark, texts), table(spark, labels, LABEL_SCHEMA), ["insult"], 3, 300
        )
    )
    flipped_df = examples_df.withColumn(
        "labels", expr("if(fold = 0, array(1 - labels[0]), labels)")
    )
    before = predict_out_of_fold(examples_df)
    after = predict_out_of_fold(flipped_df)
    assert all(
        (before[sample_key] == after[sample_key]) == (sample_key % 3 == 0)
        for sample_key in before
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark, folders):
    documents_df, labels_df = (
        read_table(spark, folders["largest"], t) for t in ("documents", "labels")
    )
    chain = fit_chain(
        documents_df, labels_df.where("doc_id % 3 > 0"), ["quality", "toxic"]
    )
    held_out_df = chain.score(
        documents_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    )
    y_true, y_pred = np.array(
        held_out_df.selectExpr("toxic > 0", "probabilities.toxic > 0.5").collect()
    ).T
    assert (y_true & y_pred).sum() >= 0.95 * y_pred.sum()
    # About 7% of the sample texts labelled toxic contain no toxic words.
    assert (y_true & y_pred).sum() >= 0.95 * 0.93 * y_true.sum()


def test_every_document_is_scored(spark, folders):
    actual = index_by_id(toxicity_scores(spark, folders["sample"]))
    assert len(actual) == read_table(spark, folders["sample"], "documents").count()
    assert all(
        row["toxic"] == (row["toxic_probability"] > 0.5) for row in actual.values()
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    texts, labels = make_labelled_corpus(300)
    chains = [
        fit_chain(
            table(spark, texts),
            table(spark, labels, LABEL_SCHEMA).repartition(num_partitions),
            ["insult"],
            3,
            max_rows,
        )
        for num_partitions, max_rows in ((1, 100), (5, 100), (5, 300))
    ]
    baseline, repartitioned, larger_sample = (
        chain.links["insult"].word_weights.tolist() for chain in chains
    )
    assert baseline == repartitioned != larger_sample


def test_edge_case_rows(spark):
    texts, labels = make_labelled_corpus(200)
    edge_cases = [
        (300, None),
        (301, ""),
        (None, "GNARL!"),
        (302, f"{random_text(100_000, 999)} gnarl"),
        texts[0],
    ]
    labels += [
        (None, 1, 1, 1),
        (300, None, 0, None),
        (999, 1, 1, 1),
        labels[1],
        (5, None, None, None),
    ]
    documents_df = add_conflicting_columns(
        table(spark, texts + edge_cases), "labels probabilities fold"
    )
    chain = fit_chain(
        documents_df,
        add_conflicting_columns(table(spark, labels, LABEL_SCHEMA), "text"),
        CATEGORIES,
    )
    scored = chain.score(documents_df).collect()
    assert len(scored) == len(texts + edge_cases)
    is_insult = {row.doc_id: row.probabilities.insult > 0.5 for row in scored}
    assert [is_insult[doc_id] for doc_id in (300, 301, None, 302)] == [
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 0, 0, 0)], 0, 0.2)]
)
def test_handles_zero_or_one_label_and_empty_input(spark, labels, low, high):
    documents_df = table(spark, [(1, "some words")])
    chain = fit_chain(documents_df, table(spark, labels, LABEL_SCHEMA), CATEGORIES)
    assert all(
        low <= probability <= high
        for probability in chain.score(documents_df).first().probabilities
    )
    assert chain.score(table(spark, [])).collect() == []
