"""Multi-label toxicity classification using a classifier chain.

Each category has a linear model whose features are the text's words and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those
probabilities, so that later models weight them according to their accuracy on unseen text.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    lower,
    pmod,
    xxhash64,
)

from tilth.functions.sql import quoted
from tilth.llm.batches import map_slices, slice_batches
from tilth.llm.columns import text_or_empty
from tilth.llm.frames import unpack_row, pack_row
from tilth.llm.hashing import hash_items, tokenize_words
from tilth.llm.linear_links import WORD_BUCKETS, LogisticModel, fit_logistic_model
from tilth.operators.lookups import Lookup
from tilth.operators.sampling import sample_rows
from tilth.workspace import stored

# Prefix length for stemming, so that inflected forms of a word share a feature.
STEM_BYTES = 6

_EXAMPLE_SCHEMA = (
    "draw long, fold int, labels array<double>, words array<int>, earlier array<double>"
)
_LINK_SCHEMA = "held_out int, words array<long>, word_weights array<double>, chain_weights array<double>"
_ALL_FOLDS = -1


def _lowercase_text_bytes() -> Column:
    return lower(text_or_empty()).cast("binary")


def _hash_word_features(texts: pa.BinaryArray) -> pa.ListArray:
    """Hash each text's distinct words and their stems into feature buckets."""

    def hash_text(text: bytes) -> np.ndarray:
        words = set(tokenize_words(text))
        stems = [word[:STEM_BYTES] for word in words if len(word) > STEM_BYTES]
        return np.sort((hash_items([*words, *stems]) % WORD_BUCKETS).astype(np.int32))

    return pa.array(map(hash_text, texts.to_pylist()), pa.list_(pa.int32()))


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


@dataclass(frozen=True)
class ClassifierChain:
    """One fitted model per category, in prediction order."""

    links: dict[str, LogisticModel]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``probabilities`` struct column, replacing any existing column with that name.

        Null text is treated as empty and scored with no word features. Rows are scored
        independently, so duplicates get identical scores. Empty input returns an empty DataFrame.
        """
        models = self.links

        @arrow_udf(", ".join(f"{quoted(category)} double" for category in models))
        def predict_chain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in slice_batches(batches):
                words = _hash_word_features(texts)
                predictions = np.empty((len(texts), 0))
                for model in models.values():
                    predictions = np.column_stack(
                        [predictions, model.probabilities(words, predictions)]
                    )
                yield pa.StructArray.from_arrays(list(predictions.T), list(models))

        scores = predict_chain(_lowercase_text_bytes()).alias("probabilities")
        return unpack_row(documents.select(pack_row(documents), scores))


def _examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int,
    max_rows: int,
) -> DataFrame:
    """Sample labelled documents for training. Duplicate texts become one example in one fold."""
    label_array = array(*(col(quoted(name)).cast("double") for name in categories))
    valid_labels = labels.select("doc_id", label_array.alias("labels")).where(
        "doc_id IS NOT NULL AND exists(labels, label -> label IS NOT NULL)"
    )
    sample = sample_rows(valid_labels.distinct(), valid_labels.columns, max_rows)
    texts = Lookup(sample, ["doc_id"]).attach(documents.select("doc_id", "text"))
    max_labels = array(*(F.max(col("labels")[idx]) for idx in range(len(categories))))
    deduplicated = texts.groupBy(_lowercase_text_bytes().alias("text")).agg(
        max_labels.alias("labels")
    )
    text_hash = xxhash64("text")
    rows = deduplicated.select(
        text_hash, pmod(text_hash, lit(folds)).cast("int"), "labels", "text"
    )

    def extract_features(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns[:3],
            _hash_word_features(batch["text"]),
            [[]] * len(batch),
        ]

    return map_slices(rows, extract_features, _EXAMPLE_SCHEMA)


def _fit_links(
    examples: DataFrame, category_idx: int, held_out_folds: list[int]
) -> dict[int, LogisticModel]:
    """Fit a category's model per held-out fold, training on the other folds. Each fit is one task."""

    def fit(group: pa.Table) -> pa.Table:
        rows = group.sort_by("draw").combine_chunks().to_batches()[0]
        model = fit_logistic_model(
            rows["words"], _to_matrix(rows["earlier"]), rows["label"].to_numpy()
        )
        weights = {name: [values] for name, values in vars(model).items()}
        return pa.table({"held_out": rows["held_out"][:1], **weights})

    label = (col("labels")[category_idx] > 0).cast("double").alias("label")
    replicated = examples.select(
        "*", label, explode(lit(held_out_folds)).alias("held_out")
    )
    training = replicated.where("label IS NOT NULL AND fold != held_out").drop("labels")
    by_fold = training.repartitionById(len(held_out_folds), "held_out").groupBy(
        "held_out"
    )
    fold_models = {
        fold: LogisticModel(
            np.array(words, np.int64), np.array(word_weights), np.array(chain_weights)
        )
        for fold, words, word_weights, chain_weights in by_fold.applyInArrow(
            fit, _LINK_SCHEMA
        ).collect()
    }
    fallback_model = LogisticModel(
        np.zeros(0, np.int64), np.zeros(0), np.zeros(category_idx + 1)
    )
    return {fold: fold_models.get(fold, fallback_model) for fold in held_out_folds}


def _with_out_of_fold_predictions(
    examples: DataFrame, fold_models: dict[int, LogisticModel]
) -> DataFrame:
    """Append each row's out-of-fold predicted probability to ``earlier``."""

    def predict_batch(batch: pa.RecordBatch) -> list:
        folds = batch["fold"].to_numpy()
        chain_features = _to_matrix(batch["earlier"])
        predictions = np.empty(len(batch))
        for fold in np.unique(folds).tolist():
            mask = folds == fold
            predictions[mask] = fold_models[fold].probabilities(
                batch["words"].filter(mask), chain_features[mask]
            )
        return [
            *batch.columns[:-1],
            list(np.column_stack([chain_features, predictions])),
        ]

    return map_slices(examples, predict_batch, _EXAMPLE_SCHEMA)


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    max_training_rows: int = 20_000,
) -> ClassifierChain:
    """Fit a classifier chain on ``documents`` joined to ``labels`` by ``doc_id``.

    ``categories`` names the 0/1 columns of ``labels`` to predict. At most ``max_training_rows``
    labelled rows are sampled by a seeded hash, which bounds the memory used by each fit. A null
    label excludes its row from that category only, and a category with no labels predicts 0.5.
    Labels with a null id or no matching document are ignored. If the same text has conflicting
    labels, the positive label takes precedence.
    """
    models = {}
    with ExitStack() as stack:
        examples = _examples(documents, labels, categories, folds, max_training_rows)
        for idx, category in enumerate(categories):
            examples = stack.enter_context(stored(examples))
            has_next_category = idx + 1 < len(categories)
            fold_models = _fit_links(
                examples, idx, [_ALL_FOLDS, *range(folds * has_next_category)]
            )
            models[category] = fold_models[_ALL_FOLDS]
            examples = _with_out_of_fold_predictions(examples, fold_models)
    return ClassifierChain(models)
