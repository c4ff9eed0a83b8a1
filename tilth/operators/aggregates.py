"""Grouped counts, totals and means, and the highest and lowest items per group.

Results are computed from *partial aggregates*: rows holding a ``records`` count plus the sum and
count of finite values for each measure. A single record is a partial aggregate of size one, and
partial aggregates can be merged repeatedly, so many queries can share one scan of a large table.

Null categories are excluded from groups. Results are unordered; sort them by their grouping
columns or by ``place`` for display.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct

from tilth.functions.numbers import round_for_ranking
from tilth.functions.sql import quoted
from tilth.operators.cleaning import drop_incomplete, finite_or_null

# Sign multipliers that let min() select the top-ranked row in either direction.
DIRECTIONS = {"highest": -1, "lowest": 1}


def _count_column_name(measure: str) -> str:
    return f"{measure}_count"


def to_partial_aggregates(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Convert each row to a single-record partial aggregate."""
    count_exprs = {
        _count_column_name(name): expr(f"nvl2({quoted(name)}, 1L, 0L)")
        for name in measures
    }
    return finite_or_null(df, measures).withColumns(
        {"records": expr("1L"), **count_exprs}
    )


def merge_partial_aggregates(
    partials_df: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge partial aggregates per ``by`` group, keeping null keys so rollups lose no records.

    ``extra_cols`` lists additional count columns to sum.
    """
    sum_cols = ["records", *measures, *map(_count_column_name, measures), *extra_cols]
    return partials_df.groupBy(*by).agg(*(F.sum(name).alias(name) for name in sum_cols))


def totals_by(
    partials_df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return ``records`` and each measure's total per group. A total with no values is 0."""
    merged_df = merge_partial_aggregates(drop_incomplete(partials_df, by), by, measures)
    return merged_df.select(*by, "records", *measures).fillna(0.0, list(measures))


def means_by(partials_df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Return the ``value_count``, ``total`` and ``mean`` of a measure per group."""
    total_col = quoted(measure)
    count_col = quoted(_count_column_name(measure))
    return merge_partial_aggregates(
        drop_incomplete(partials_df, by), by, [measure]
    ).selectExpr(
        *by,
        f"{count_col} AS value_count",
        f"nvl({total_col}, 0) AS total",
        f"try_divide({total_col}, {count_col}) AS mean",
    )


def aggregate_by_category(
    partials_df: DataFrame, columns: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Return one partial aggregate per ``column_name`` and non-null ``category``."""
    sum_cols = ["records", *measures, *map(_count_column_name, measures)]
    long_df = partials_df.unpivot(sum_cols, list(columns), "column_name", "category")
    return merge_partial_aggregates(
        long_df.dropna(subset="category"), ["column_name", "category"], measures
    )


def category_shares(partials_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``records``, ``percent`` and frequency rank (``place``) per column and category."""
    counts_df = aggregate_by_category(partials_df, columns)
    column_window = Window.partitionBy("column_name")
    rank = row_number().over(column_window.orderBy(desc("records"), "category"))
    percent = 100.0 * col("records") / F.sum("records").over(column_window)
    return counts_df.withColumns({"percent": percent, "place": rank.cast("bigint")})


def select_highest_and_lowest(
    df: DataFrame, by: Sequence[str], item_col: str, value_col: str
) -> DataFrame:
    """Return the rows with the highest and lowest value per group, labelled by ``direction``.

    Ties are broken by ascending item name in both directions. Null values are ignored.
    """
    other_cols = [name for name in df.columns if name not in (*by, item_col)]
    agg_exprs = [
        F.min(
            struct(
                (sign * round_for_ranking(value_col)).alias("_rank"),
                item_col,
                *other_cols,
            )
        ).alias(direction)
        for direction, sign in DIRECTIONS.items()
    ]
    extremes_df = df.dropna(subset=[value_col]).groupBy(*by).agg(*agg_exprs)
    return unpivot_directions(extremes_df, by)


def unpivot_directions(extremes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot the ``highest`` and ``lowest`` structs into one row each and drop ``_rank``."""
    long_df = extremes_df.unpivot(list(by), list(DIRECTIONS), "direction", "_row")
    return long_df.select(*by, "direction", "_row.*").drop("_rank")
