"""SentencePiece encoding and decoding, with N-best segmentation of each full text.

A *word* here ends at any boundary no piece can span, so scripts without spaces also have short
words. A text's lattice is a sequence of word lattices, and Viterbi runs once per distinct word in
a batch. The N best paths can differ from the best path only in the N - 1 words with the smallest
margin to their second-best segmentation, so the A* search is restricted to those words.
"""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    reverse,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tilth.llm.batches import slice_batches
from tilth.llm.frames import unpack_row, pack_row
from tilth.llm.piece_lattice import UNREACHABLE_COST, Lattice
from tilth.llm.piece_vocabulary import SEPARATOR_BYTE, COST_SCALE, Vocabulary
from tilth.llm.tokenizer_files import read_tokenizer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger slices gain more from word deduplication. Lattice chunks are sized to fit the CPU cache.
_SLICE_BYTES = 6 << 20
_LATTICE_BYTES = 1 << 16

_ENCODING_SCHEMA = """struct<piece_ids: array<int>, score: double, round_trip: boolean,
    alternatives: array<struct<score: double,
        edits: array<struct<start: int, length: int, piece_ids: array<int>>>>>>"""


def _split_words(
    texts: pa.BinaryArray, vocabulary: Vocabulary
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into words, preserving spaces. Return the words and each text's word offsets."""
    prefixed = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
    )
    text_starts = np.append(0, np.cumsum(pc.binary_length(prefixed)))
    buffer = prefixed.buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_starts[-1])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = vocabulary.is_cut[data[:-1], data[1:]]
    is_start[text_starts] = True
    word_starts = np.flatnonzero(is_start).astype(np.int32)
    buffers = [None, pa.py_buffer(word_starts), buffer]
    words = pa.Array.from_buffers(pa.binary(), len(word_starts) - 1, buffers)
    return words, np.searchsorted(word_starts, text_starts)


def _find_lowest_margin_indices(margins: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` lowest-margin words. Ties go to earlier words."""
    if not count or not len(margins):
        return np.zeros(0, np.int64)
    kth = min(count, len(margins)) - 1
    candidates = np.flatnonzero(
        margins <= min(np.partition(margins, kth)[kth], UNREACHABLE_COST - 1)
    )
    return np.sort(candidates[np.argsort(margins[candidates], kind="stable")[:count]])


def _compute_path_edits(path: list[tuple[int, int]], words: list[tuple]) -> list[tuple]:
    """Diff a path against the best segmentation. Each word is (text, piece offset, best ids)."""
    word_ends = list(
        accumulate(len(text) + len(SEPARATOR_BYTE) for text, _, _ in words)
    )
    pieces_by_word = [[] for _ in words]
    for position, piece in path:
        pieces_by_word[bisect_right(word_ends, position)].append(piece)
    segmentations = (pieces[:-1] for pieces in pieces_by_word)
    return [
        (start, len(best_ids), new_ids)
        for (_, start, best_ids), new_ids in zip(words, segmentations)
        if new_ids != best_ids
    ]


def _find_alternative_paths(
    word_sequences: list[list[tuple]],
    costs: list[int],
    count: int,
    vocabulary: Vocabulary,
) -> Iterator[list[tuple]]:
    """Yield the scores and edits of the ``count`` next-best paths for each text's word sequence."""
    # The words need not be adjacent in the text, so add a separator to stop pieces spanning them.
    joined = [
        b"".join(text + SEPARATOR_BYTE for text, _, _ in words)
        for words in word_sequences
    ]
    strings = pa.array(joined, pa.binary())
    words_and_costs = zip(word_sequences, costs)
    for chunk in slice_batches([strings], _LATTICE_BYTES):
        lattice = Lattice(chunk, vocabulary)
        for string_index, (words, cost) in enumerate(
            islice(words_and_costs, len(chunk))
        ):
            alternatives = (
                (-(cost + extra_cost) / COST_SCALE, edits)
                for extra_cost, path in lattice.ranked_paths(string_index)
                if (edits := _compute_path_edits(path, words))
            )
            yield list(islice(alternatives, count))


def _encode_batch(texts: pa.BinaryArray, n_best: int, vocabulary: Vocabulary) -> list:
    """Encode a batch of texts, returning one column per field of ``_ENCODING_SCHEMA``."""
    words, offsets = _split_words(texts, vocabulary)
    dict_encoded = words.dictionary_encode()
    # Append an empty word so the lattice is non-empty even when every text is empty.
    distinct_words = pa.concat_arrays([dict_encoded.dictionary, pa.array([b""])])
    chunk_results = [
        Lattice(chunk, vocabulary).best_paths()
        for chunk in slice_batches([distinct_words], _LATTICE_BYTES)
    ]
    pieces, costs, margins = zip(*chunk_results)
    pieces = pa.concat_arrays(pieces).take(dict_encoded.indices)
    costs, margins = (
        np.concatenate(chunks)[dict_encoded.indices.to_numpy()]
        for chunks in (costs, margins)
    )
    ids = pa.ListArray.from_arrays(pieces.offsets.take(offsets), pieces.values)
    total_costs = np.diff(np.append(0, np.cumsum(costs))[offsets])

    candidates_by_text = [
        start + _find_lowest_margin_indices(margins[start:end], n_best - 1)
        for start, end in zip(offsets, offsets[1:])
    ]
    candidates = np.concatenate(candidates_by_text)
    text_starts = np.repeat(
        ids.offsets.to_numpy()[:-1], [len(indices) for indices in candidates_by_text]
    )
    starts = (pieces.offsets.to_numpy()[candidates] - text_starts).tolist()
    word_records = zip(
        words.take(candidates).to_pylist(), starts, pieces.take(candidates).to_pylist()
    )
    word_sequences = [
        list(islice(word_records, len(indices))) for indices in candidates_by_text
    ]
    alternatives = list(
        _find_alternative_paths(
            word_sequences, total_costs.tolist(), n_best - 1, vocabulary
        )
    )
    return [
        ids,
        -total_costs / COST_SCALE,
        pc.equal(vocabulary.decode(ids), texts),
        alternatives,
    ]


def encode_pieces(
    documents: DataFrame, model_path: str | None = None, n_best: int = 4
) -> DataFrame:
    """Tokenize ``text`` with a SentencePiece model, returning the top ``n_best`` segmentations.

    Adds or overwrites four columns: ``piece_ids`` (the best segmentation), ``score`` (its log
    probability), ``round_trip`` (whether it decodes to the text) and ``alternatives`` (up to
    ``n_best - 1``, best first). Each alternative is stored as ``edits`` to the best ids; use
    ``apply_edits`` to reconstruct it. Tie-breaking depends only on the text.

    Texts are not normalised and a literal U+2581 uses byte fallback, so every text round-trips.
    With a BPE model the ids are valid for its decoder, but may differ from those produced by its
    merge order. Null and empty texts produce no pieces, and invalid UTF-8 becomes U+FFFD. Rows are
    encoded independently, so duplicates get identical results and empty input gives empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    model = read_tokenizer(model_path, DEFAULT_MODEL)
    arrow_schema = pa.schema(to_arrow_type(DataType.fromDDL(_ENCODING_SCHEMA)))

    @arrow_udf(_ENCODING_SCHEMA)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model)
        for texts in slice_batches(batches, _SLICE_BYTES):
            fields = _encode_batch(texts, n_best, vocabulary)
            yield pa.record_batch(fields, schema=arrow_schema).to_struct_array()

    text = coalesce(make_valid_utf8("text"), lit("")).cast("binary")
    encoded = documents.select(pack_row(documents), encode(text).alias("encoding"))
    return unpack_row(encoded.select("row", "encoding.*"))


def apply_edits(piece_ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative segmentation by applying ``edits`` to ``piece_ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["piece_ids"], suffix)

    return aggregate(reverse(edits), piece_ids, apply_edit)


def decode_pieces(piece_ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of piece ids to text. Null input returns null.

    Control pieces and null ids are skipped, invalid UTF-8 bytes become U+FFFD, and an
    out-of-vocabulary id raises an error.
    """
    model = read_tokenizer(model_path, DEFAULT_MODEL)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Vocabulary(model).decode, slice_batches(batches, _SLICE_BYTES))

    return make_valid_utf8(decode(piece_ids).cast("string"))
