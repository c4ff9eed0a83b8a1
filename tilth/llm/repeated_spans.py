"""Exact substring deduplication using a sparse suffix array.

Ranking the suffix at every byte would shuffle 100 times the corpus size. Instead, each window of
the minimum length selects one content-defined *anchor* (a minimizer), so identical windows select
the same anchor and adjacent windows usually share one. Only suffixes at anchors are ranked. Exact
duplicates of an earlier document are removed in full and excluded from ranking.

1. Each suffix is first ranked by its *seed*, a 64-bit hash of just over half a window. A window
   with a unique seed is unique.
2. Prefix doubling extends the ranked prefix (``reach``) past the window length. If a suffix ties
   with an earlier one, every window within that prefix is a confirmed duplicate.
3. This covers a repeated span from its first anchor to its last. The remaining boundary windows
   and their candidate first occurrences are then grouped by seed and compared byte for byte.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    pmod,
    posexplode,
    sha2,
    shiftright,
    unhex,
    xxhash64,
)

from tilth.llm.batches import map_records
from tilth.llm.frames import encode_documents, join_summary
from tilth.llm.hashing import GOLDEN_RATIO, hash_items
from tilth.llm.prefix_doubling import iter_doubling_rounds, rerank
from tilth.operators.lookups import Lookup
from tilth.operators.numbering import number_rows
from tilth.workspace import materialize, short_lived_shuffles, stored

MIN_WINDOW_BYTES = 16

# Skew threshold: the windows around this many occurrences of a seed take a few hundred megabytes.
# More frequent seeds are salted into groups of this size for ranking, and their windows are
# compared by aggregation. Sampling one in ``PROBE_STEP`` documents is enough to detect them, since
# missing one does not affect correctness.
FREQUENT_SEED = 50_000
PROBE_STEP = 64

_SEEDS_SCHEMA = "number long, places array<int>, seeds array<long>"
_FRAGMENT_SCHEMA = (
    "position long, windows int, seed long, frequent boolean, bytes binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept_bytes binary"


def _find_true_runs(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end of each run of true values."""
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()


def _build_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the indices covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class _WindowScanner:
    """Byte-level document operations. A position is ``(doc_number << place_bits) + byte_offset``."""

    length: int
    place_bits: int

    @property
    def seed_length(self) -> int:
        return self.length // 2 + 1

    @property
    def choices(self) -> int:
        """Number of candidate seeds per window, and so the maximum byte gap between anchors."""
        return self.length - self.seed_length + 1

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor (minimum-hash seed) offsets and the first window that selects each."""
        prefixes = np.ndarray(
            len(text) - self.seed_length + 1, "<u8", text, strides=(1,)
        )
        minima = (prefixes * GOLDEN_RATIO) >> 32 << 32 | np.arange(
            len(prefixes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        first_windows = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        return (minima[first_windows] & 0xFFFFFFFF).astype(np.int32), first_windows

    def _digests(self, text: bytes, places: np.ndarray) -> np.ndarray:
        size = self.seed_length
        return hash_items(
            [text[offset : offset + size] for offset in places.tolist()]
        ).view(np.int64)

    def seeds(self, records: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each document's anchor offsets and seed hashes."""
        for doc_number, text in records:
            if (len(text) + self.length) >> self.place_bits:
                raise ValueError(
                    f"{len(text)} bytes are too long for so many documents"
                )
            offsets = self.anchors(text)[0]
            yield doc_number, offsets, self._digests(text, offsets)

    def fragments(self, records: Iterator[tuple]) -> Iterator[tuple]:
        """Yield runs of confirmed duplicate windows (no bytes) and unresolved windows (with bytes)."""
        for (
            doc_number,
            text,
            offsets,
            frequent_offsets,
            match_starts,
            match_ends,
        ) in records:
            base_position = doc_number << self.place_bits
            n_windows = len(text) - self.length + 1
            confirmed = _build_coverage_mask(n_windows, match_starts, match_ends)
            for start, end in _find_true_runs(confirmed):
                yield base_position + start, end - start, None, None, None
            anchors, first_windows = self.anchors(text)
            idx = np.searchsorted(anchors, offsets)
            unresolved = np.flatnonzero(~confirmed)
            bounds = np.searchsorted(unresolved, np.append(first_windows, n_windows))
            idx = idx[bounds[idx] < bounds[idx + 1]]
            frequent = set(frequent_offsets.tolist())
            seeds = self._digests(text, anchors[idx])
            columns = (
                anchors[idx],
                seeds,
                unresolved[bounds[idx]],
                unresolved[bounds[idx + 1] - 1],
            )
            for offset, seed, first, last in zip(
                *(column.tolist() for column in columns)
            ):
                content = text[first : last + self.length]
                yield base_position + first, last - first + 1, seed, offset in frequent, content

    def seen_before(self, records: Iterator[tuple]) -> Iterator[tuple]:
        """Yield runs of duplicate windows. Fragments must be sorted by seed and position."""
        length, current_seed = self.length, None
        for seed, position, content in records:
            if seed != current_seed:
                # Identical windows have the same relative anchor offset, so a single fragment
                # cannot contain duplicates.
                current_seed = seed
                first_fragment = content
                seen = set()
                continue
            n_windows = len(content) - length + 1
            run_start = 0
            for start in () if content in first_fragment else range(n_windows):
                window = content[start : start + length]
                if window not in seen and window not in first_fragment:
                    seen.add(window)
                    if run_start < start:
                        yield position + run_start, start - run_start
                    run_start = start + 1
            if run_start < n_windows:
                yield position + run_start, n_windows - run_start

    def cut(self, records: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each document's duplicate spans and the bytes left after removing them.

        A document that is at least one window long but has no number is an exact duplicate.
        """
        for doc_id, text, doc_number, starts, counts in records:
            if doc_number is None and len(text) >= self.length:
                yield doc_id, len(text), [(0, len(text))], b""
            elif not len(starts):
                yield doc_id, len(text), [], text
            else:
                removed = _build_coverage_mask(
                    len(text), starts, starts + counts + self.length - 1
                )
                kept_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
                yield doc_id, len(text), [
                    tuple(span) for span in _find_true_runs(removed)
                ], kept_bytes


def _unpack_positions(rows: DataFrame, scanner: _WindowScanner) -> DataFrame:
    """Unpack ``position`` into a document ``number`` and a byte offset (``place``)."""
    offset = col("position").bitwiseAND((1 << scanner.place_bits) - 1).cast("int")
    doc_number = shiftright("position", scanner.place_bits)
    return rows.withColumns({"number": doc_number, "place": offset})


def _number_distinct_texts(texts: DataFrame, min_bytes: int) -> Lookup:
    """Deduplicate texts of at least ``min_bytes`` and number their first occurrences in id order."""
    by_hash = texts.where(F.length("text") >= min_bytes).groupBy(
        unhex(sha2("text", 256))
    )
    first_ids = by_hash.agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return Lookup(number_rows(first_ids, ["doc_id"], "number", first=0), ["doc_id"])


def _build_anchor_suffixes(
    distinct_texts: DataFrame, scanner: _WindowScanner
) -> DataFrame:
    """Return one suffix per anchor, with its ``seed`` and the ``offset`` to the next anchor."""
    seeds = map_records(distinct_texts, scanner.seeds, _SEEDS_SCHEMA)
    return seeds.select(
        "number", "places", posexplode("seeds").alias("at", "seed")
    ).selectExpr(
        f"shiftleft(number, {scanner.place_bits}) + places[at] AS position",
        "get(places, at + 1) - places[at] AS offset",
        "seed",
    )


def _compute_initial_ranks(
    distinct_texts: DataFrame, scanner: _WindowScanner
) -> DataFrame:
    """Rank suffixes by seed, dropping those whose seed is unique.

    Frequent seeds are salted by document and ranked within each salt bucket. Equal ranks still
    imply equal bytes. Duplicates across buckets are resolved in the final comparison.
    """
    sample = _build_anchor_suffixes(
        distinct_texts.where(F.hash("number") % PROBE_STEP == 0), scanner
    )
    counts = sample.groupBy("seed").agg((count("*") * PROBE_STEP).alias("estimate"))
    frequent = Lookup(
        counts.where(col("estimate") >= FREQUENT_SEED), ["seed"], "estimate"
    )
    # Round up to a power of two so that the salt buckets of adjacent seeds align.
    n_buckets = expr(f"bigint(pow(2, ceil(log2(estimate / {FREQUENT_SEED}))))")
    suffixes = _unpack_positions(
        frequent.attach(_build_anchor_suffixes(distinct_texts, scanner), "left"),
        scanner,
    )
    salted = suffixes.withColumn("salt", pmod(xxhash64("number"), n_buckets))
    ranked = rerank(salted, ["seed", "salt"])
    return ranked.where("tied OR salt IS NOT NULL").selectExpr(
        "position",
        "rank",
        f"{scanner.seed_length} AS reach",
        "offset",
        "isnotnull(salt) frequent",
    )


def _aggregate_matches(
    first: DataFrame, doubling_rounds: list[DataFrame], scanner: _WindowScanner
) -> DataFrame:
    """Collect each document's shared-seed anchors and ranges of confirmed duplicate windows."""
    ranks = reduce(DataFrame.union, doubling_rounds, first.drop("frequent").limit(0))
    duplicates = ranks.where(f"rank < position AND reach >= {scanner.length}")
    confirmed = _unpack_positions(duplicates, scanner).selectExpr(
        "number",
        "place",
        f"reach - {scanner.length - 1} AS proven",
        "false AS frequent",
    )
    shared_anchors = _unpack_positions(first, scanner).selectExpr(
        "number", "place", "0", "frequent"
    )
    aggregations = {
        "places": "collect_list(place) FILTER (WHERE proven = 0)",
        "frequent_places": "collect_list(place) FILTER (WHERE frequent)",
        "proof_starts": "collect_list(place) FILTER (WHERE proven > 0)",
        "proof_ends": "collect_list(place + proven) FILTER (WHERE proven > 0)",
    }
    per_document = (
        confirmed.union(shared_anchors).repartition("number").groupBy("number")
    )
    return per_document.agg(
        *(expr(sql).alias(name) for name, sql in aggregations.items())
    )


def _find_repeated_windows(fragments: DataFrame, scanner: _WindowScanner) -> DataFrame:
    """Return all runs of duplicate windows as a start ``position`` and a count of ``windows``."""
    confirmed = fragments.where("seed IS NULL").select("position", "windows")
    infrequent = fragments.where("NOT frequent").select("seed", "position", "bytes")
    sorted_fragments = infrequent.repartition("seed").sortWithinPartitions(
        "seed", "position"
    )
    infrequent_duplicates = map_records(
        sorted_fragments, scanner.seen_before, "position long, windows int"
    )
    exploded = fragments.where("frequent").selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS at"
    )
    contents = exploded.selectExpr(
        "position + at AS position",
        f"substring(bytes, at + 1, {scanner.length}) AS content",
    )
    first_positions = contents.groupBy("content").agg(F.min("position").alias("first"))
    frequent_duplicates = join_summary(contents, first_positions, "content").where(
        "first < position"
    )
    return confirmed.union(infrequent_duplicates).union(
        frequent_duplicates.selectExpr("position", "1")
    )


def remove_repeated_spans(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a lower offset in
    the same document. Occurrences may overlap but never cross documents. The result has ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` as byte offsets with exclusive ends, and the
    ``kept_bytes`` of the UTF-8 text. A span boundary may split a multi-byte character.

    Null text is treated as empty. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the maximum text. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    texts = encode_documents(documents)
    doc_numbers = _number_distinct_texts(texts, min_bytes)
    scanner = _WindowScanner(
        min_bytes, min(32, 63 - doc_numbers.table.count().bit_length())
    )
    distinct_texts = doc_numbers.attach(texts).select("number", "text")

    with short_lived_shuffles(documents.sparkSession), ExitStack() as rank_tables:

        def store(rows: DataFrame) -> DataFrame:
            return rank_tables.enter_context(stored(rows))

        initial_ranks = store(_compute_initial_ranks(distinct_texts, scanner))
        # At this prefix length, a suffix covers every window that starts before the next anchor.
        doubling_rounds = list(
            iter_doubling_rounds(initial_ranks, min_bytes + scanner.choices - 1, store)
        )
        matches = distinct_texts.join(
            _aggregate_matches(initial_ranks, doubling_rounds, scanner), "number"
        )
        with stored(
            map_records(matches, scanner.fragments, _FRAGMENT_SCHEMA)
        ) as fragments:
            rank_tables.close()
            runs = _unpack_positions(
                _find_repeated_windows(fragments, scanner), scanner
            ).groupBy("number")
            runs_per_doc = runs.agg(
                *(collect_list(name).alias(name) for name in ("place", "windows"))
            )
            removals = materialize(
                doc_numbers.table.join(runs_per_doc, "number", "left")
            )

    return map_records(
        texts.join(removals, "doc_id", "left"), scanner.cut, _RESULT_SCHEMA
    )
