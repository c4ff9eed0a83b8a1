"""Detect benchmark contamination, including items whose numbers, names or units were changed.

Documents and items are normalised to templates that replace such words with typed slots. Sliding
windows over the templates are joined by hash. Matches at the same offset form an alignment, which
counts only if its slot substitutions are consistent, as in a reparameterised question. Verbatim
matches always count. A template of mostly slots would match any list, so it can only extend an
alignment anchored by a more distinctive window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tilth.llm.columns import covered_length, expand_struct, indices, let, text_or_empty
from tilth.llm.frames import unpack_row, pack_row
from tilth.operators.lookups import Lookup
from tilth.workspace import pin

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{Nd}++(?:[.,]\p{Nd}++)*+"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"

# Spelled-out numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve fifteen twenty
    thirty forty fifty sixty seventy eighty ninety hundred thousand million""".split()

# Units of length, area, mass, volume, time, speed and money. Unit words also match with a plural s.
UNIT_SYMBOLS = (
    "mm cm m km ft inches feet mg g kg lb lbs oz ml l min hr mph kph percent".split()
)
UNIT_WORDS = (
    """millimeter centimeter meter metre kilometer kilometre inch foot yard mile acre
    hectare gram kilogram ounce pound ton tonne liter litre cup pint gallon second minute hour day
    week month year cent dollar euro rupee degree""".split()
)

# Words never treated as names, even when capitalised at the start of a sentence.
FUNCTION_WORDS = """a after all an and are as at be before but by calculate can did do does each
    every find for from he her his how if in is it its no not of on or she so that the their then
    there these they this to was we were what when where which while who why with you""".split()


def slot_type(token: Column, lowered: Column) -> Column:
    """Return a token's placeholder, or null for ordinary words. ``lowered`` is its lower case."""
    units = [*UNIT_SYMBOLS, *UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS)]
    is_name = (
        (token != lowered)
        & token.rlike(_CAPITALISED_PATTERN)
        & ~lowered.isin(FUNCTION_WORDS)
    )
    return (
        when(
            F.ascii(token).between(ord("0"), ord("9")) | lowered.isin(NUMBER_WORDS),
            NUMBER,
        )
        .when(lowered.isin(units), UNIT)
        .when(is_name, NAME)
    )


def canonical_form(text: Column) -> Column:
    """Normalise text to a struct of equal-length arrays: lowercase ``words`` and ``template``."""

    def to_struct(tokens: Column, words: Column) -> Column:
        template = zip_with(
            tokens, words, lambda t, word: coalesce(slot_type(t, word), word)
        )
        return struct(words.alias("words"), template.alias("template"))

    return let(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0),
        lambda tokens: let(
            transform(tokens, lambda t: lower(t)), lambda w: to_struct(tokens, w)
        ),
    )


def _build_windows(texts: DataFrame, width: int) -> DataFrame:
    """Emit two rows per window: one keyed by its template and a ``literal`` one keyed by its words.

    The literal key matches copies with altered case, where names can no longer be detected.
    """
    id_cols = [name for name in texts.columns if name != "text"]
    normalised = texts.select(*id_cols, expand_struct(canonical_form(text_or_empty())))
    windows = normalised.select(
        "*", explode(indices(size("words") - (width - 1))).alias("place")
    )
    variants = windows.select("*", explode(lit([False, True])).alias("literal"))

    def hash_window(col_name: str) -> Column:
        return xxhash64(
            *(col(col_name)[col("place") + offset] for offset in range(width))
        )

    join_key = when(col("literal"), bitwise_not(hash_window("words"))).otherwise(
        hash_window("template")
    )
    return variants.select(
        *id_cols,
        "place",
        "literal",
        join_key.alias("key"),
        size("words").alias("length"),
        *(
            F.slice(name, col("place") + 1, width).alias(name)
            for name in ("words", "template")
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Build benchmark windows, flagging anchors (at most two-thirds slots) as ``telling``."""
    items = benchmark.select(
        "item_id", xxhash64("item_id", "text").alias("item_key"), "text"
    )
    n_slots = size(F.filter("template", lambda token: token.isin(NUMBER, NAME, UNIT)))
    windows = _build_windows(items.distinct(), width).withColumn(
        "telling", 3 * n_slots <= 2 * width
    )
    item_cols = (
        f"{name} AS item_{name}" for name in ("place", "length", "words", "template")
    )
    return windows.selectExpr(
        "key", "item_id", "item_key", "literal", "telling", *item_cols
    )


def _find_window_matches(texts: DataFrame, index: Lookup, width: int) -> DataFrame:
    return index.attach(
        _build_windows(texts, width).drop("template", "length", "literal")
    )


def _extend_matches(
    texts: DataFrame, hits: DataFrame, slot_heavy: Lookup, width: int
) -> DataFrame:
    """Find matches of ``slot_heavy`` templates that align with an anchor match of the same item.

    Each is probed only at its expected position, which avoids a join explosion between numeric
    tables in documents and lists in the benchmark.
    """
    row_key = xxhash64("doc_id", "text_key").alias("row_key")
    offset = expr("place - item_place AS offset")
    anchors = hits.where("telling").select(row_key, "item_key", offset).distinct()
    candidates = slot_heavy.attach(anchors).withColumn(
        "place", expr("item_place + offset")
    )
    index = Lookup(candidates, ["row_key", "place", "key"])
    anchored_docs = Lookup(index.table.select("row_key").distinct(), ["row_key"])
    return _find_window_matches(
        anchored_docs.attach(texts.select("*", row_key)), index, width
    ).select(hits.columns)


def _aggregate_alignments(hits: DataFrame) -> DataFrame:
    """Collect matched positions, verbatim positions and substitutions for each alignment."""
    substitutions = expr("""filter(
        transform(item_template, (slot, i) -> struct(slot, item_words[i] AS old, words[i] AS new)),
        filling -> startswith(filling.slot, '<'))""")
    grouped = hits.groupBy(
        "doc_id", "text_key", "item_id", expr("place - item_place AS offset")
    )
    return grouped.agg(
        F.max("item_length").alias("item_length"),
        collect_set("item_place").alias("places"),
        expr("collect_set(item_place) FILTER (WHERE words = item_words) AS copied"),
        array_distinct(flatten(collect_set(substitutions))).alias("fillings"),
    )


def _find_all_alignments(
    texts: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    """Return both base and extended alignments, so that an extension cannot invalidate a match."""
    windows = _build_benchmark_windows(benchmark, width)
    is_indexed = col("literal") | col("telling")
    hits = _find_window_matches(
        texts, Lookup(windows.where(is_indexed), ["key"]), width
    )
    slot_heavy = Lookup(windows.where(~is_indexed), ["item_key"])
    if slot_heavy.is_empty:
        return _aggregate_alignments(hits)
    hits = pin(hits)
    extended = hits.union(_extend_matches(texts, hits, slot_heavy, width))
    return _aggregate_alignments(hits).union(_aggregate_alignments(extended))


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that each item value has a single replacement and distinct names remain distinct."""
    old_values = transform(substitutions, lambda sub: concat(sub["slot"], sub["old"]))
    new_names = F.filter(substitutions, lambda sub: sub["slot"] == NAME)["new"]
    is_unique = [
        size(array_distinct(arr)) == size(arr) for arr in (old_values, new_names)
    ]
    return is_unique[0] & is_unique[1]


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    A match requires verbatim windows or consistent alignments covering ``min_tokens`` of the item,
    or all of a shorter item. Each row has ``doc_id``, a ``text_key`` to distinguish texts sharing
    an id, ``item_id``, ``matched_tokens``, ``coverage`` and a ``reparameterised`` flag.

    Case and punctuation are ignored. Null texts never match, nor do texts shorter than ``window``
    tokens, which are too common to indicate contamination. Duplicate rows count once.
    """
    texts = documents.select("doc_id", xxhash64("text").alias("text_key"), "text")
    is_consistent = _is_consistent_substitution(col("fillings"))
    has_changes = exists("fillings", lambda sub: sub["old"] != sub["new"])
    alignments = _find_all_alignments(texts, benchmark, window).withColumn(
        "changed", is_consistent & has_changes
    )
    valid_positions = when(is_consistent, col("places")).otherwise(col("copied"))
    matched_windows = alignments.withColumn("place", explode(valid_positions))
    candidates = matched_windows.groupBy("doc_id", "text_key", "item_id").agg(
        covered_length(collect_set("place"), window).alias("matched_tokens"),
        F.max("item_length").alias("item_length"),
        bool_or("changed").alias("reparameterised"),
    )
    matches = candidates.where(f"matched_tokens >= least({min_tokens}, item_length)")
    return matches.withColumn("coverage", expr("matched_tokens / item_length")).drop(
        "item_length"
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Annotate every row of ``documents`` with the results of ``find_benchmark_matches``.

    Adds ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and ``reparameterised`` of
    the item with the highest coverage (lowest id on ties), overwriting columns with those names.
    Null and empty texts are never flagged. Rows with a null or duplicate id are evaluated on their
    own text. An empty benchmark flags no rows. Empty input produces empty output.
    """
    matches = find_benchmark_matches(documents, benchmark, window, min_tokens)
    best_match = expr(
        "min(struct(-coverage, item_id, coverage, reparameterised)) AS best"
    )
    summary = matches.groupBy(
        xxhash64("doc_id", "text_key").alias("row_key"), "text_key"
    ).agg(count("*").alias("n_items"), best_match)
    packed = documents.select(pack_row(documents), xxhash64("text").alias("text_key"))
    packed = packed.withColumn("row_key", xxhash64("row.doc_id", "text_key"))
    flagged = Lookup(summary, ["row_key", "text_key"]).attach(packed, "left")
    return unpack_row(
        flagged.selectExpr(
            "row",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            "best.item_id",
            "nvl(best.coverage, 0) AS coverage",
            "nvl(best.reparameterised, false) AS reparameterised",
        )
    )
