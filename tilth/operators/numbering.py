"""Row numbers for groups, or whole tables, that are too large for one task.

A window sends a whole group to one task. Here rows are range-partitioned evenly instead, which
splits large groups. A row's number is its position within its partition plus its group's row
count in earlier partitions, so only one count per partition and group needs to be combined.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from tilth.operators.lookups import Lookup
from tilth.workspace import materialize, pin

# Groups up to this size are numbered with a regular window function.
WINDOW_ROWS = 100_000

# ``monotonically_increasing_id`` uses this many low bits for the row, the rest for the partition.
_RANGE_BIT = 33


def _sort_into_ranges(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows by ``order``.

    Adds the partition ID as ``_range`` and an ID that is consecutive within it as ``_slot``.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range bounds are sampled, so materialize the result before two plan branches depend on them.
    indexed_df = pin(sorted_df.withColumn("_slot", monotonically_increasing_id()))
    return indexed_df.withColumn(
        "_range", expr(f"int(shiftright(_slot, {_RANGE_BIT}))")
    )


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    number: str = "row_no",
    first: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers across the whole DataFrame, sorted by ``order``."""
    indexed_df = _sort_into_ranges(rows, order)
    sizes = dict(indexed_df.groupBy("_range").count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
    )
    offsets = ", ".join(
        f"{start - (i << _RANGE_BIT)}L" for i, start in enumerate(starts)
    )
    numbered_df = indexed_df.withColumn(
        number, expr(f"_slot + array({offsets})[_range]")
    )
    return numbered_df.drop("_slot", "_range")


def number_large_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    number: str = "row_no",
) -> DataFrame:
    """Number each group's rows from 1 and add ``group_size``. Rows with null keys are dropped.

    Best for a few groups of any size. For many groups, see ``number_mixed_groups``.
    """
    indexed_df = _sort_into_ranges(rows.dropna(subset=list(by)), [*by, *order])
    range_key = ["_range", *by]
    range_stats = indexed_df.groupBy(*range_key).agg(
        F.min("_slot").alias("_first"), count("*").alias("_rows")
    )
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")
    offsets = range_stats.select(
        *range_key,
        (preceding_count + 1 - col("_first")).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    joined_df = Lookup(offsets, range_key).attach(indexed_df)
    return joined_df.select(
        *rows.columns, expr("_slot + _offset").alias(number), "group_size"
    )


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add each column's inclusive running sum ``<name>_so_far`` and ``<name>_total`` per group."""
    indexed_df = _sort_into_ranges(rows, [*by, *order])
    range_key = ["_range", *by]
    group_window = Window.partitionBy(*by)
    range_totals = indexed_df.groupBy(*range_key).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    cumulative_window = group_window.orderBy("_range")
    offsets = range_totals.select(
        *range_key,
        *(
            (F.sum(name).over(cumulative_window) - col(name)).alias(f"{name}_so_far")
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in columns),
    )
    range_window = Window.partitionBy(*range_key).orderBy("_slot")
    sums = {
        f"{n}_so_far": col(f"{n}_so_far") + F.sum(n).over(range_window) for n in columns
    }
    return (
        Lookup(offsets, range_key)
        .attach(indexed_df)
        .withColumns(sums)
        .drop("_slot", "_range")
    )


def number_mixed_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    number: str = "row_no",
) -> DataFrame:
    """Number rows like ``number_large_groups``, but range-partition only the large groups."""
    rows = materialize(rows.dropna(subset=list(by)))
    sizes = rows.groupBy(xxhash64(*by).alias("_group")).agg(count("*").alias("_rows"))
    large_groups = Lookup(sizes.where(col("_rows") > WINDOW_ROWS), ["_group"])

    def number_with_window(df: DataFrame) -> DataFrame:
        ordered_window = Window.partitionBy(*by).orderBy(*order)
        group_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = F.row_number().over(ordered_window).cast("bigint")
        return df.withColumns(
            {number: row_number, "group_size": count("*").over(group_window)}
        )

    if large_groups.is_empty:
        return number_with_window(rows)
    joined_df = large_groups.attach(rows.withColumn("_group", xxhash64(*by)), "left")
    small_group_rows = joined_df.where("_rows IS NULL").select(*rows.columns)
    large_group_rows = joined_df.where("_rows IS NOT NULL").select(*rows.columns)
    return number_with_window(small_group_rows).union(
        number_large_groups(large_group_rows, by, order, number)
    )
