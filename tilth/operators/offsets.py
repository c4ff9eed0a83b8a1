"""Detect lost messages from gaps in log offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

# Limit each window partition to 2^20 consecutive offsets, regardless of log partition size.
BLOCK_BITS = 20


def _find_gaps_between_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the missing offset ranges between consecutive [``first``, ``last``] spans."""
    next_start = lead("first").over(Window.partitionBy(*by).orderBy("first"))
    gaps = spans.withColumn("following", next_start).where("following - 1 > last")
    return gaps.selectExpr(
        *by, "last + 1 AS first_missing", "following - 1 AS last_missing"
    )


def offset_gaps(
    messages: DataFrame, by: Sequence[str], offset_column: str = "msg_offset"
) -> DataFrame:
    """Return the bounds and length of each gap between observed offsets, per group.

    Offsets are packed into 64-bit bitmaps before the shuffle. Gaps are then detected within
    blocks of consecutive offsets, and across block boundaries.
    """
    bitmaps = messages.groupBy(*by, expr(f"{offset_column} & -64 AS base")).agg(
        expr(f"bit_or(shiftleft(1L, int({offset_column} & 63))) AS bits")
    )

    def find_set_bits(bitmap_sql: str) -> str:
        return f"filter(sequence(0, 63), at -> getbit({bitmap_sql}, at) = 1)"

    starts = find_set_bits("bits & ~shiftleft(bits, 1)")
    ends = find_set_bits("bits & ~shiftrightunsigned(bits, 1)")
    runs = (
        f"if(bits = -1, arrays_zip(array(0), array(63)), arrays_zip({starts}, {ends}))"
    )
    spans = bitmaps.selectExpr(
        *by, "base", f"inline({runs}) AS (start, end)"
    ).selectExpr(
        *by,
        f"shiftright(base, {BLOCK_BITS}) AS block",
        "base + start AS first",
        "base + end AS last",
    )
    blocks = spans.groupBy(*by, "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    gaps = (
        _find_gaps_between_spans(spans, [*by, "block"])
        .drop("block")
        .union(_find_gaps_between_spans(blocks, by))
    )
    return gaps.withColumn("lost_messages", expr("last_missing - first_missing + 1"))
