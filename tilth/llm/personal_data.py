"""Column expressions for detecting and redacting personal data (PII) in text.

A span is a struct with ``start`` and ``end`` offsets in both code points and UTF-8 bytes, a
``kind``, the matched ``value`` and its ``replacement``. Spans sort by start, then detector order.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    exists,
    forall,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tilth.llm.columns import let, prefix_scan

SPANS_TYPE = """array<struct<start: int, order: int, end: int, byte_start: int, byte_end: int,
    kind: string, value: string, replacement: string>>"""
_MATCHES_TYPE = "array<struct<value: string, end: int, byte_end: int>>"


@dataclass(frozen=True)
class Detector:
    """Detects the leftmost, non-overlapping matches of ``pattern`` that pass ``check``."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] = lambda _: lit(True)
    # A substring present in every match, used as a prefilter to skip the regex for most texts.
    clue: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _has_embedded_card(value: Column) -> Column:
    return ~_is_card(value) & exists(
        regexp_extract_all(value, lit(_STANDARD_CARD_PATTERN), 0), _is_card
    )


def _may_embed_phone(value: Column) -> Column:
    return length(_extract_digits(value)) > 15


_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_STANDARD_CARD_PATTERN = r"\b(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})\b"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", _CARD_PATTERN, _is_card),
    Detector("phone", _PHONE_PATTERN, _is_phone, clue="+"),
)

# A card or phone match can include an adjacent number, such as an expiry date, and then fail
# validation. These detectors find such digit runs so that the entire run is masked.
RUN_DETECTORS = (
    Detector("card_run", _CARD_PATTERN, _has_embedded_card),
    Detector("phone_run", _PHONE_PATTERN, _may_embed_phone, clue="+"),
)


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def match_spans(
    text: Column,
    pattern: str,
    kind: str,
    order: int,
    replacement: Callable[[Column], Column],
) -> Column:
    """Return a span for each match of ``pattern`` whose ``replacement`` is not null.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def compute_end_offsets(
        values: Column, gaps: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        return prefix_scan(
            transform(values, lambda x, i: length_fn(gaps[i]) + length_fn(x)),
            operator.add,
        )

    def to_span(match: Column) -> Column:
        value = match["value"]
        end = match["end"]
        byte_end = match["byte_end"]
        start = end - length(value)
        byte_start = byte_end - octet_length(value)
        position_fields = start, lit(order), end, byte_start, byte_end
        return struct(*position_fields, lit(kind), value, replacement(value))

    def build_spans(values: Column, gaps: Column) -> Column:
        offsets = (
            compute_end_offsets(values, gaps, length_fn)
            for length_fn in (length, octet_length)
        )
        matches = transform(
            arrays_zip(values, *offsets).cast(_MATCHES_TYPE), to_span
        ).cast(SPANS_TYPE)
        return F.filter(matches, lambda match: match["replacement"].isNotNull())

    def build_spans_if_matched(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(empty_spans())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_if_matched)


def entity_spans(text: Column, detectors: tuple[Detector, ...] = DETECTORS) -> Column:
    """Return the sorted spans from all detectors. Spans of different kinds may overlap."""

    def apply_detector(order: int, detector: Detector) -> Column:
        def mask(value: Column) -> Column:
            return when(detector.check(value), f"[{detector.kind.upper()}]")

        spans = match_spans(text, detector.pattern, detector.kind, order, mask)
        return when(text.contains(detector.clue), spans).otherwise(empty_spans())

    return sort_array(
        concat(*(apply_detector(*entry) for entry in enumerate(detectors)))
    )


def transform_with_prior_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Map ``func(span, prior_end)`` over sorted spans, passing the maximum preceding byte end."""
    return let(
        prefix_scan(spans["byte_end"], greatest),
        lambda max_ends: transform(
            spans, lambda span, i: func(span, coalesce(get(max_ends, i - 1), lit(0)))
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans in the text. Overlapping spans merge and use the first replacement."""

    def rewrite(text_bytes: Column) -> Column:
        def build_segment(span: Column, prior_end: Column) -> Column:
            gap = substring(
                text_bytes, prior_end + 1, span["byte_start"] - prior_end
            ).cast("string")
            return when(
                span["byte_start"] >= prior_end, concat(gap, span["replacement"])
            )

        suffix = substring(
            text_bytes, array_max(spans["byte_end"]) + 1, length(text_bytes)
        )
        return concat_ws(
            "", transform_with_prior_end(spans, build_segment), suffix.cast("string")
        )

    return when(size(spans) > 0, let(text.cast("binary"), rewrite)).otherwise(text)
