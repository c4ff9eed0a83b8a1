"""Queries that run each corpus operator on a full table in a data directory and return audit metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tilth.llm.chat_trees import pack_conversations, unpack_conversations
from tilth.llm.corpus import read_table
from tilth.llm.decontamination import flag_contamination
from tilth.llm.licenses import scan_licenses
from tilth.llm.line_quality import evaluate_quality
from tilth.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tilth.llm.personal_data import DETECTORS
from tilth.llm.pieces import encode_pieces
from tilth.llm.repeated_spans import remove_repeated_spans
from tilth.llm.sanitisation import sanitise
from tilth.llm.toxicity import fit_chain
from tilth.llm.url_filter import classify_urls, create_rule_table

# Each rule is (verdict, host, path).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word, symbol, repetition and boilerplate counts and the filter result per document."""
    return evaluate_quality(_read_documents(spark, data_dir, "source")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "depleted", "n_removed_lines", "n_removed_words"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% word-bigram similarity threshold."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report removals per document."""
    return remove_repeated_spans(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def _format_labels(labels: Column) -> Column:
    return concat_ws(",", sort_array(array_distinct(labels)))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, by explicit mention or by text match."""
    mention_labels = col("mentions.label")
    match_labels = col("matches.label")
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        _format_labels(mention_labels).alias("base_labels"),
        _format_labels(concat(mention_labels, match_labels)).alias("labels"),
        expr("nvl(array_max(matches.score), double(size(mentions) > 0)) AS score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on the rules matching its URL or its aliases."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Pack conversations into trees, unpack the tokens, and return checksums and lengths."""
    trees = pack_conversations(turns, learn_end_mark=False)
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return unpack_conversations(trees).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark).drop("text")


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four segmentations and whether the best decodes to its text."""
    encoded = encode_pieces(_read_documents(spark, data_dir)).drop("text")
    return encoded.withColumn("n_pieces", size("piece_ids").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's junk probability, then use it as a feature to predict toxicity."""
    documents = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality junk", "toxic"
    )
    scored = fit_chain(documents, labels, ["junk", "toxic"]).score(documents)
    return scored.selectExpr(
        "doc_id",
        "probabilities.toxic > 0.5 AS toxic",
        "probabilities.toxic AS toxic_probability",
        "probabilities.junk AS junk_probability",
    )


def _format_spans(spans: Column) -> Column:
    return concat_ws(
        ",", transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms that could re-identify it after masking."""
    entities = F.filter(
        "spans", lambda span: span.kind.isin([detector.kind for detector in DETECTORS])
    )
    counts = (
        expr(
            f"bigint(size(filter(spans, span -> span.kind = '{detector.kind}'))) AS n_{detector.kind}"
        )
        for detector in DETECTORS
    )
    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *counts,
        sha2(_format_spans(entities), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
