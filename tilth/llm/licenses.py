"""Detect licence passages by diagonal voting.

Each word n-gram shared by a document and a template votes for a diagonal: its document position
minus its template position. A verbatim passage puts all its votes on one diagonal, and each word
insertion or deletion shifts later votes to an adjacent one. Diagonal bands with enough votes are
then verified against the document's words.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    posexplode,
    struct,
)

from tilth.llm.batches import map_records
from tilth.llm.frames import encode_documents
from tilth.llm.hashing import hash_ngrams, tokenize_words
from tilth.llm.license_templates import LICENSE_NAME_PHRASES, TEMPLATES
from tilth.operators.lookups import Lookup

Template = tuple[str, list[bytes]]

_FINDINGS_SCHEMA = """doc_id long, n_words long, mentions array<struct<start: long, label: string>>,
    matches array<struct<start: long, end: long, label: string, score: double>>"""


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], width: int
) -> DataFrame:
    """Return one row per template n-gram: hash, template id, position and template length."""
    rows = [
        (ngram, template_id, pos, len(words))
        for template_id, (_, words) in enumerate(templates)
        for pos, ngram in enumerate(hash_ngrams(words, width).view(np.int64).tolist())
    ]
    columns = ["gram", "template", "template_place", "template_words"]
    return spark.createDataFrame(pa.table(list(zip(*rows)), columns))


def _document_ngrams(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per document n-gram, with its hash (``gram``) and position (``place``)."""

    def hash_documents(records: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in records:
            yield doc_id, hash_ngrams(tokenize_words(text), width).view(np.int64)

    ngrams = map_records(texts, hash_documents, "doc_id long, grams array<long>")
    return ngrams.select("doc_id", posexplode("grams").alias("place", "gram"))


def _find_diagonal_bands(hits: DataFrame, width: int, max_drift: int) -> DataFrame:
    """Merge diagonals at most ``max_drift`` apart into bands with ``votes`` and a word span."""
    pair_keys = ["doc_id", "template", "template_words"]
    diagonals = hits.groupBy(
        *pair_keys, expr("place - template_place AS diagonal")
    ).agg(
        count("*").alias("votes"),
        F.min("place").alias("start"),
        F.max("place").alias("last"),
    )
    window_spec = Window.partitionBy(*pair_keys).orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window_spec) > max_drift
    banded = diagonals.withColumn("band", count_if(is_new_band).over(window_spec))
    return banded.groupBy(*pair_keys, "band").agg(
        F.sum("votes").alias("votes"),
        F.min("start").alias("start"),
        (F.max("last") + width).alias("end"),
    )


def lcs_length(template: Sequence[bytes], span: Sequence[bytes]) -> int:
    """Compute the longest common subsequence length (bit-parallel, one bit per template word)."""
    word_masks: dict[bytes, int] = {}
    for pos, word in enumerate(template):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    unmatched = full_mask = (1 << len(template)) - 1
    for word in span:
        hits = unmatched & word_masks.get(word, 0)
        unmatched = ((unmatched + hits) | (unmatched - hits)) & full_mask
    return len(template) - unmatched.bit_count()


def _verify_spans(
    words: list[bytes],
    spans: list[dict],
    templates: Sequence[Template],
    min_score: float,
) -> list[tuple]:
    """Keep spans scoring at least ``min_score``, ranking overlaps by matched minus missing words."""
    candidates = []
    for span in spans:
        label, template_words = templates[span["template"]]
        n_matched = lcs_length(template_words, words[span["start"] : span["end"]])
        if (score := n_matched / len(template_words)) >= min_score:
            candidates.append(
                (
                    len(template_words) - 2 * n_matched,
                    span["start"],
                    span["end"],
                    label,
                    score,
                )
            )
    covered, matches = np.zeros(len(words), bool), []
    for _, start, end, label, score in sorted(candidates):
        if not covered[start:end].any():
            covered[start:end] = True
            matches.append((start, end, label, score))
    return sorted(matches)


def _find_mentions(words: list[bytes], phrases: Sequence[Template]) -> list[tuple]:
    """Return the start position and label of every exact phrase match."""
    return sorted(
        (start, label)
        for label, phrase in phrases
        if phrase[-1] in words
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    )


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_NAME_PHRASES,
    ngram_size: int = 3,
    max_drift: int = 8,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``n_words``, exact phrase ``mentions`` and template ``matches`` for each document.

    Positions are zero-based word offsets with exclusive ends. ASCII case and punctuation are
    ignored. A match's ``score`` is the fraction of template words found in order within its span.
    Ties between overlapping matches are broken by position, then label.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the text
    that sorts last. Other columns are ignored. Empty input produces empty output.
    """
    template_tokens = [
        (label, tokenize_words(t.encode()))
        for label, texts in templates.items()
        for t in texts
    ]
    phrase_tokens = [
        (label, tokenize_words(phrase.encode())) for phrase, label in phrases.items()
    ]
    if (
        not template_tokens
        or min(len(words) for _, words in template_tokens) < ngram_size
    ):
        raise ValueError(f"templates are needed, each of at least {ngram_size} words")

    texts = encode_documents(documents)
    index = Lookup(
        _template_ngrams(documents.sparkSession, template_tokens, ngram_size), ["gram"]
    )
    bands = _find_diagonal_bands(
        index.attach(_document_ngrams(texts, ngram_size)), ngram_size, max_drift
    )
    # Each missing word removes at most ``ngram_size`` votes from a passage.
    threshold = col("template_words") * (1 - ngram_size * (1 - min_score)) - ngram_size
    spans = collect_list(struct("template", "start", "end")).alias("spans")
    span_lookup = Lookup(
        bands.where(col("votes") > threshold).groupBy("doc_id").agg(spans), ["doc_id"]
    )

    def verify(records: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, candidates in records:
            words = tokenize_words(text)
            matches = (
                _verify_spans(words, candidates, template_tokens, min_score)
                if candidates
                else []
            )
            yield doc_id, len(words), _find_mentions(words, phrase_tokens), matches

    return map_records(span_lookup.attach(texts, "left"), verify, _FINDINGS_SCHEMA)
