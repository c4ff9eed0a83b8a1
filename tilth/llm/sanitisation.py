"""Mask personal data (PII) and the terms that could re-identify it.

A masked entity can still be re-identified from a nearby word that occurs nowhere else. Following
Sánchez and Batet (2016), a term's *disclosure* of an entity is their pointwise mutual information
divided by the entity's information content, both estimated from corpus document frequencies:

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

Disclosure is 1 for a term that occurs only with the entity, and 0 for a term independent of it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    array_union,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    log,
    lower,
    make_valid_utf8,
    map_contains_key,
    map_from_arrays,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tilth.llm.columns import expand_struct, let, text_or_empty
from tilth.llm.frames import join_summary, unpack_row, pack_row
from tilth.llm.personal_data import (
    DETECTORS,
    RUN_DETECTORS,
    Detector,
    entity_spans,
    match_spans,
    replace_spans,
    transform_with_prior_end,
)
from tilth.operators.lookups import Lookup
from tilth.workspace import pin, stored

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_ROW_KEY = ["row_key", "text_key"]
_PAIR_COLUMNS = ["entity", "term", "with_entity", "with_term"]


def keep_initials(term: Column) -> Column:
    """Generalise a term to its first two characters followed by ``*``."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for which entities to protect and the maximum disclosure allowed per term."""

    detectors: tuple[Detector, ...] = DETECTORS + RUN_DETECTORS
    max_disclosure: float = 0.9
    # A term and an entity must co-occur, at any distance, in this many distinct texts to be scored.
    min_texts: int = 1
    # A rare word can co-occur with an entity once by chance. If they share only one text, the term
    # must be within this many bytes of the entity, e.g. a surname next to an address.
    context_bytes: int = 60
    # Maps a lowercase term to a more general one, or to null if there is none.
    generalise: Callable[[Column], Column] = keep_initials


def _with_row_key(documents: DataFrame) -> DataFrame:
    """Pack all columns into ``row`` and add a composite key that does not require unique ids."""
    keys = [xxhash64("doc_id").alias("row_key"), xxhash64("text").alias("text_key")]
    return documents.select(pack_row(documents), *keys)


def _extract_terms(text: Column) -> Column:
    return array_remove(array_distinct(split(lower(text), _TERM_SEPARATOR_PATTERN)), "")


def _with_generalisations(terms: Column, policy: DisclosurePolicy) -> Column:
    """Add each term's generalisation to the array so that its disclosure is scored too."""
    return let(
        terms,
        lambda originals: array_union(
            originals, transform(originals, policy.generalise)
        ),
    )


def _find_entity_mentions(documents: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the ``terms`` of each document containing PII and the ``context`` of each ``entity``."""
    text = text_or_empty("row.text")
    margin = policy.context_bytes

    def build_mentions(padded: Column) -> Column:
        def build_mention(span: Column) -> Column:
            size = span["byte_end"] - span["byte_start"] + 2 * margin
            context = substring(padded, span["byte_start"] + 1, size).cast("string")
            # Drop any partial word or character at the edges of the context window.
            trimmed = regexp_replace(
                make_valid_utf8(context), r"^\S*+|(?<!\S)\S++\z", ""
            )
            entity = xxhash64(span["kind"], lower(span["value"]))
            return struct(
                entity.alias("entity"), _extract_terms(trimmed).alias("context")
            )

        return transform("spans", build_mention)

    spans = struct(entity_spans(text, policy.detectors).alias("spans"))
    with_spans = _with_row_key(documents.select("doc_id", "text")).select(
        "*", expand_struct(spans)
    )
    padding = lit(" " * margin)
    return with_spans.where("size(spans) > 0").select(
        *_ROW_KEY,
        _extract_terms(text).alias("terms"),
        let(concat(padding, text, padding).cast("binary"), build_mentions).alias(
            "mentions"
        ),
    )


def _exceeds_disclosure_limit(
    cooccurrences: Column, corpus_size: int, policy: DisclosurePolicy
) -> Column:
    """Check whether a term-entity pair exceeds the disclosure limit, given its co-occurrence count."""
    information_content = log(lit(corpus_size) / col("with_entity"))
    pmi = log(cooccurrences / col("with_term")) + information_content
    return try_divide(pmi, information_content) > policy.max_disclosure


def _may_exceed_disclosure_limit(corpus_size: int, policy: DisclosurePolicy) -> Column:
    """Check the limit at the maximum possible co-occurrence count, to prune common terms early."""
    return _exceeds_disclosure_limit(
        least("with_entity", "with_term"), corpus_size, policy
    )


def _explode_terms(terms: Column, policy: DisclosurePolicy) -> Column:
    return explode(_with_generalisations(terms, policy)).alias("term")


def _find_recurring_pairs(
    pii_docs: DataFrame,
    entity_texts: DataFrame,
    term_counts: DataFrame,
    n_docs: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return candidate entity-term pairs that co-occur in multiple texts, at any distance."""
    min_texts = max(policy.min_texts, 2)
    # Entities in exactly the same texts are revealed by the same terms, so keep one representative.
    # Otherwise two versions of a directory would cross join all its entries with all its words.
    entity_groups = entity_texts.where(col("texts") >= min_texts).groupBy(
        "text_key", "texts_key", "with_entity"
    )
    entities = entity_groups.agg(F.min("entity").alias("entity"))
    texts = join_summary(
        pii_docs, entities.select("text_key").distinct(), "text_key", "semi"
    )
    text_terms = texts.select(
        "text_key", _explode_terms(col("terms"), policy)
    ).distinct()
    with_counts = join_summary(
        text_terms, term_counts.where(col("with_term") >= min_texts), "term"
    )
    pairs = with_counts.join(entities, "text_key").where(
        _may_exceed_disclosure_limit(n_docs, policy)
    )
    return (
        pairs.groupBy(*_PAIR_COLUMNS)
        .count()
        .where(col("count") >= min_texts)
        .select(*_PAIR_COLUMNS)
    )


def _find_candidate_pairs(
    pii_docs: DataFrame, term_counts: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return entity-term pairs that may exceed the limit, with the document frequency of each side."""
    doc_entities = pii_docs.selectExpr(
        "text_key", "explode(array_distinct(mentions.entity)) AS entity"
    )
    entity_text_counts = doc_entities.groupBy("entity", "text_key").count()
    entity_stats = entity_text_counts.groupBy("entity").agg(
        F.sum("count").alias("with_entity"),
        count("*").alias("texts"),
        bit_xor("text_key").alias("texts_key"),
    )
    entity_texts = join_summary(
        entity_text_counts.drop("count"), entity_stats, "entity"
    )
    mentions = pii_docs.select("text_key", inline("mentions"))
    context_terms = mentions.select(
        "entity", "text_key", _explode_terms(col("context"), policy)
    ).distinct()
    pairs = (
        context_terms.groupBy("entity", "term")
        .count()
        .where(col("count") >= policy.min_texts)
    )
    with_counts = join_summary(
        join_summary(pairs, entity_stats, "entity"), term_counts, "term"
    )
    context_pairs = with_counts.where(
        _may_exceed_disclosure_limit(n_docs, policy)
    ).select(*_PAIR_COLUMNS)
    return context_pairs.union(
        _find_recurring_pairs(pii_docs, entity_texts, term_counts, n_docs, policy)
    ).distinct()


def _find_revealing_terms(
    documents: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each document's terms and generalisations that reveal one of its entities."""
    mentions = pii_docs.select(*_ROW_KEY, inline("mentions"))
    n_docs = documents.count()
    corpus_terms = documents.select(
        _explode_terms(_extract_terms(text_or_empty()), policy)
    )
    with stored(
        corpus_terms.groupBy("term").agg(count("*").alias("with_term"))
    ) as term_counts:
        candidates = Lookup(
            _find_candidate_pairs(pii_docs, term_counts, n_docs, policy), ["term"]
        )
    doc_candidates = candidates.attach(
        pii_docs.select(*_ROW_KEY, _explode_terms(col("terms"), policy))
    )
    cooccurrences = pin(doc_candidates.join(mentions, [*_ROW_KEY, "entity"], "semi"))
    with_counts = join_summary(
        cooccurrences,
        cooccurrences.groupBy("entity", "term").count(),
        ["entity", "term"],
    )
    return with_counts.where(
        _exceeds_disclosure_limit(col("count"), n_docs, policy)
    ).select(*_ROW_KEY, "term")


def _build_replacement_map(revealing_terms: Column, policy: DisclosurePolicy) -> Column:
    """Map each term to its generalisation, or to the placeholder if that is null or also revealing."""

    def resolve_replacements(term_map: Column) -> Column:
        def choose_replacement(term: Column, generalisation: Column) -> Column:
            is_safe = generalisation.isNotNull() & ~map_contains_key(
                term_map, generalisation
            )
            return when(is_safe, generalisation).otherwise(REDACTION_PLACEHOLDER)

        return transform_values(term_map, choose_replacement)

    generalised = transform(revealing_terms, policy.generalise)
    return let(map_from_arrays(revealing_terms, generalised), resolve_replacements)


def _find_redaction_spans(
    text: Column, revealing_terms: Column, policy: DisclosurePolicy
) -> Column:
    """Return the spans of entities and of revealing terms that do not start inside an entity."""

    def find_term_spans(replacements: Column) -> Column:
        def get_replacement(term: Column) -> Column:
            return try_element_at(replacements, lower(term))

        return match_spans(
            text, _TERM_PATTERN, TERM_KIND, len(policy.detectors), get_replacement
        )

    def drop_overlapping_term(span: Column, prior_end: Column) -> Column:
        return when(
            (span["kind"] != TERM_KIND) | (span["byte_start"] >= prior_end), span
        )

    def add_term_spans(entities: Column) -> Column:
        combined = sort_array(
            concat(
                entities,
                let(_build_replacement_map(revealing_terms, policy), find_term_spans),
            )
        )
        disjoint = let(
            combined,
            lambda spans: array_compact(
                transform_with_prior_end(spans, drop_overlapping_term)
            ),
        )
        return when(revealing_terms.isNull(), entities).otherwise(disjoint)

    return let(entity_spans(text, policy.detectors), add_term_spans)


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Mask PII in ``text``, along with any terms in the same document that could re-identify it.

    Every occurrence of such a term in the document is generalised, or redacted if the
    generalisation also exceeds the disclosure limit. Documents without PII are unchanged.

    Adds ``sanitised_text`` and ``spans`` (``kind``, ``start``, ``end``, ``replacement``), replacing
    any existing columns with those names. Offsets are code points in the input, end exclusive.
    Null text stays null and has no spans. Rows with null or duplicate ids are each sanitised, and
    exact duplicate texts count once towards ``min_texts``. Empty input returns an empty DataFrame.
    """
    with stored(_find_entity_mentions(documents, policy)) as pii_docs:
        per_document = _find_revealing_terms(documents, pii_docs, policy).groupBy(
            *_ROW_KEY
        )
        revealing_terms = Lookup(
            per_document.agg(collect_set("term").alias("revealing")), _ROW_KEY
        )
    rows = revealing_terms.attach(_with_row_key(documents), "left")

    def build_result(spans: Column) -> Column:
        output_fields = ("kind", "start", "end", "replacement")
        output_spans = transform(
            spans, lambda s: struct(*(s[name].alias(name) for name in output_fields))
        )
        sanitised_text = replace_spans(col("row.text"), spans)
        return struct(
            sanitised_text.alias("sanitised_text"), output_spans.alias("spans")
        )

    spans = _find_redaction_spans(text_or_empty("row.text"), col("revealing"), policy)
    return unpack_row(rows.select("row", expand_struct(let(spans, build_result))))
