"""Quality filtering: remove per-host boilerplate lines and flag low-quality documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tilth.llm.columns import covered_length, expand_struct, indices, let, text_or_empty
from tilth.llm.frames import unpack_row, pack_row
from tilth.operators.lookups import Lookup
from tilth.workspace import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering."""

    # A line is boilerplate if it appears in more than this many documents from the same host.
    max_line_documents: int = 5
    # A document is ``depleted`` if boilerplate removal leaves less than this fraction of its words.
    min_remaining_share: float = 0.4
    # Base rules, applied to the original text before boilerplate removal.
    min_words: int = 50
    max_repeat_percent: int = 50


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text."""

    def build_ngram(start: Column) -> Column:
        tokens = (words[start + offset] for offset in range(REPEAT_WINDOW))
        return struct(xxhash64(*tokens).alias("key"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_key = get(sorted_ngrams, i - 1)["key"]
            next_key = get(sorted_ngrams, i + 1)["key"]
            return (ngram["key"] == prev_key) | (ngram["key"] == next_key)

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    ngrams = transform(indices(size(words) - (REPEAT_WINDOW - 1)), build_ngram)
    return covered_length(let(sort_array(ngrams), find_duplicate_starts), REPEAT_WINDOW)


def compute_text_signals(text: Column) -> Column:
    """Return a struct of word, character, symbol and repetition counts for a single text."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_signals(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(array_remove(split(text, WHITESPACE_PATTERN), ""), build_signals)


def _line_key(line: Column) -> Column:
    """Hash a line's lowercased letters, so lines differing only in dates or counters match."""
    letters = lower(regexp_replace(line, r"[^\p{L}\p{M}]+", ""))
    return let(letters, lambda normalised: when(normalised != "", xxhash64(normalised)))


def _find_boilerplate_lines(
    line_keys: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``boilerplate`` line positions for each ``host_key`` and ``text_key``.

    Lines are exploded and joined, so array sizes are bounded by one text regardless of host size.
    """
    occurrences = line_keys.selectExpr(
        "host_key", "text_key", "posexplode(lines) AS (place, line)"
    )
    occurrences = occurrences.where("line IS NOT NULL")
    doc_counts = (
        occurrences.drop("place").distinct().groupBy("host_key", "line").count()
    )
    frequent_lines = doc_counts.where(
        col("count") > thresholds.max_line_documents
    ).drop("count")
    matches = Lookup(frequent_lines, ["host_key", "line"]).attach(occurrences)
    return matches.groupBy("host_key", "text_key").agg(
        collect_set("place").alias("boilerplate")
    )


def _remove_lines(text: Column, boilerplate: Column) -> Column:
    """Remove lines by position and return a struct of the cleaned text and removal counts."""
    positions = coalesce(boilerplate, array())

    def build_result(lines: Column) -> Column:
        def join_lines(line_indices: Column) -> Column:
            return concat_ws("\n", transform(line_indices, lambda i: get(lines, i)))

        return struct(
            join_lines(array_except(indices(size(lines)), positions)).alias(
                "clean_text"
            ),
            size(positions).cast("bigint").alias("n_removed_lines"),
            regexp_count(join_lines(positions), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("n_removed_words"),
        )

    return let(split(text, "\n"), build_result)


def evaluate_quality(
    documents: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and flag which documents to keep.

    Adds the ``compute_text_signals`` fields, ``clean_text``, ``n_removed_lines``,
    ``n_removed_words`` and the flags ``base_failed``, ``depleted`` and ``kept``, overwriting
    columns with those names.

    Exact duplicates within a host count once, so they cannot make their own lines boilerplate, and
    all get the same flags. Lines without letters are always kept. Null text is treated as empty and
    fails the base rules. Null hosts are grouped together. Empty input produces empty output.
    """
    keys = [
        xxhash64(host_col).alias("host_key"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]
    lines = transform(split(text_or_empty(), "\n"), _line_key).alias("lines")
    with stored(documents.select(*keys, lines)) as line_keys:
        lookup = Lookup(
            _find_boilerplate_lines(line_keys, thresholds), ["host_key", "text_key"]
        )
    packed = documents.select(pack_row(documents), *keys)
    text = text_or_empty("row.text")
    n_words = col("n_words")
    cleaned = lookup.attach(packed, "left").select(
        "row", expand_struct(_remove_lines(text, col("boilerplate")))
    )
    repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    base_failed = (n_words < thresholds.min_words) | repetitive
    depleted = (
        n_words - col("n_removed_words") < thresholds.min_remaining_share * n_words
    )
    flags = {
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~(base_failed | depleted),
    }
    return unpack_row(
        cleaned.select("*", expand_struct(compute_text_signals(text))).withColumns(
            flags
        )
    )
