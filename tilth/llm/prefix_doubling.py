"""Suffix ranking by distributed prefix doubling.

Each suffix is a row with its ``position`` in the corpus and a ``rank`` for its first ``reach``
bytes. The rank is the position of the earliest suffix with the same prefix. ``offset`` points to a
later suffix that starts within that prefix. Sorting by the pair of ranks gives the rank of a prefix
about twice as long, and the two offsets are summed. A suffix drops out once its prefix is unique or
its ``reach`` meets the threshold.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr


def rerank(suffixes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Partition suffixes by ``key_cols`` and add each suffix's ``rank`` and ``tied`` flag.

    Rows with the same key are shuffled to one task. Doubling only ever splits equivalence classes,
    so skew is avoided as long as no initial class is large.
    """
    window = Window.partitionBy(*key_cols)
    rank_cols = {
        "rank": F.min("position").over(window),
        "tied": count("*").over(window) > 1,
    }
    return suffixes.withColumns(rank_cols)


def _build_rank_pairs(pending: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Pair each pending suffix's rank with the rank at its offset, dropping unmatched suffixes."""
    successors = suffixes.hint("shuffle_hash").alias("b")
    joined = pending.alias("a").join(
        successors, expr("a.position + a.offset = b.position")
    )
    return joined.selectExpr(
        "a.position",
        "a.rank AS first_rank",
        "a.offset AS distance",
        "b.rank AS second_rank",
        "a.offset + b.reach AS reach",
        "a.offset + b.offset AS offset",
    )


def iter_doubling_rounds(
    suffixes: DataFrame, threshold: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the suffixes still tied after each round, using ``checkpoint`` to truncate lineage."""
    while not (pending := suffixes.where(col("reach") < threshold)).isEmpty():
        ranked = rerank(
            _build_rank_pairs(pending, suffixes),
            ["first_rank", "distance", "second_rank"],
        )
        suffixes = checkpoint(
            ranked.where("tied").select("position", "rank", "reach", "offset")
        )
        yield suffixes
