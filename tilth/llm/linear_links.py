"""A single classifier chain stage: logistic regression on words and upstream probabilities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tilth.llm.batches import slice_batches

WORD_BUCKETS = 1 << 22

# Feature selection thresholds: the minimum G-test statistic (p of about 1 in 5,000) and the
# minimum frequency ratio between classes. Using only discriminative words prevents a long text
# from accumulating a decisive score through length alone.
MIN_EVIDENCE = 14
MIN_RATIO = 4
RIDGE_PENALTY = 0.03
NUM_ITERATIONS = 500


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _find_occurrences(
    documents: pa.ListArray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and word index of each occurrence of the sorted ``words``."""
    tokens = documents.flatten().to_numpy()
    is_selected = np.zeros(WORD_BUCKETS, bool)
    is_selected[words] = True
    matches = np.flatnonzero(is_selected[tokens])
    doc_indices = np.searchsorted(
        np.cumsum(documents.value_lengths()), matches, side="right"
    )
    return doc_indices, np.searchsorted(words, tokens[matches])


def _select_discriminative_words(
    documents: pa.ListArray, labels: np.ndarray
) -> np.ndarray:
    """Return the sorted word buckets that pass the G-test and frequency ratio thresholds."""
    counts = np.zeros((2, WORD_BUCKETS), np.int32)
    offset = 0
    for batch in slice_batches([documents]):
        token_labels = np.repeat(
            labels[offset : offset + len(batch)].astype(int), batch.value_lengths()
        )
        np.add.at(
            counts.ravel(),
            token_labels * WORD_BUCKETS + batch.flatten().to_numpy(),
            np.int32(1),
        )
        offset += len(batch)
    words = np.flatnonzero(counts[0] + counts[1] >= 2)
    counts = counts[:, words]
    class_sizes = np.array([[len(labels) - labels.sum()], [labels.sum()]])
    rates = counts / np.maximum(class_sizes, 1)
    pooled_rates = counts.sum(axis=0) / len(labels)
    g_stats = 2 * (counts * np.log(np.where(counts, rates / pooled_rates, 1))).sum(
        axis=0
    )
    return words[
        (g_stats >= MIN_EVIDENCE) & (rates.max(axis=0) >= MIN_RATIO * rates.min(axis=0))
    ]


@dataclass(frozen=True)
class LogisticModel:
    """Weights for word buckets and upstream probabilities. The last chain weight is the bias."""

    words: np.ndarray
    word_weights: np.ndarray
    chain_weights: np.ndarray

    def probabilities(
        self, documents: pa.ListArray, upstream_probs: np.ndarray
    ) -> np.ndarray:
        """Predict the category probability from each document's words and ``upstream_probs``."""
        doc_indices, word_indices = _find_occurrences(documents, self.words)
        word_logits = np.bincount(
            doc_indices, self.word_weights[word_indices], len(documents)
        )
        return _sigmoid(
            word_logits
            + upstream_probs @ self.chain_weights[:-1]
            + self.chain_weights[-1]
        )


def fit_logistic_model(
    documents: pa.ListArray, upstream_probs: np.ndarray, labels: np.ndarray
) -> LogisticModel:
    """Minimise L2-regularised log loss using accelerated gradient descent."""
    words = _select_discriminative_words(documents, labels)
    doc_indices, word_indices = _find_occurrences(documents, words)
    dense_features = np.column_stack([upstream_probs, np.ones(len(labels))])

    def sum_features(row_weights: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(word_indices, row_weights[doc_indices], len(words)),
            row_weights @ dense_features,
        )

    def compute_residuals(weights: np.ndarray) -> np.ndarray:
        logits = (
            np.bincount(doc_indices, weights[word_indices], len(labels))
            + dense_features @ weights[len(words) :]
        )
        return _sigmoid(logits) - labels

    # Row sums of X'X / 4 bound the curvature, which gives a safe step size for each weight.
    row_sums = np.bincount(doc_indices, minlength=len(labels)) + dense_features.sum(
        axis=1
    )
    step_sizes = 1 / (sum_features(row_sums) / 4 + RIDGE_PENALTY)
    weights = lookahead = np.zeros(len(step_sizes))
    for iteration in range(NUM_ITERATIONS):
        new_weights = lookahead - step_sizes * (
            sum_features(compute_residuals(lookahead)) + RIDGE_PENALTY * lookahead
        )
        weights, lookahead = new_weights, new_weights + (
            new_weights - weights
        ) * iteration / (iteration + 3)
    return LogisticModel(words, weights[: len(words)], weights[len(words) :])
