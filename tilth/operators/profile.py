"""Table profiling: schema, missing values, duplicates, distinct counts and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline

from tilth.functions.sql import choice, double_literal, quoted, text_literal
from tilth.operators.cleaning import (
    FLOAT_TYPES,
    drop_incomplete,
    finite_or_null,
    unpivot_finite_values,
    nan_as_null,
)
from tilth.operators.quantiles import (
    QUARTILES,
    OrderStatistics,
    grouped_quantiles,
    rank_columns,
)

# Maps each statistic name to a SQL aggregate template, where {0} is the column placeholder.
Statistics = Mapping[str, str]

MOMENTS = {
    "value_count": "count({0})",
    "mean": "avg({0})",
    "deviation": "stddev_samp({0})",
    "min_value": "min({0})",
    "max_value": "max({0})",
}

# Like MOMENTS, but handles overflowing squares at the cost of a second stddev on scaled values.
WIDE_MOMENTS = MOMENTS | {
    "deviation": """if(greatest(max({0}), -min({0})) < 1e140D, stddev_samp({0}),
        stddev_samp({0} * pow(2, -540)) * pow(2, 540))"""
}

# Maps each measure to its finite (min, max). Both are None if it has no finite values.
Ranges = Mapping[str, tuple[float | None, float | None]]


def expand_column_statistics(
    columns: Sequence[str], statistics: Statistics
) -> dict[str, Statistics]:
    """Render the SQL aggregate templates for each column."""
    return {
        column: {name: sql.format(quoted(column)) for name, sql in statistics.items()}
        for column in columns
    }


def aggregate_per_column(
    rows: DataFrame,
    label_col: str,
    statistics: Mapping[str, Statistics],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each column's named aggregates in one pass, returning a row per group and column."""
    structs = []
    for column, aggregates in statistics.items():
        fields_sql = "".join(f", {sql} AS {name}" for name, sql in aggregates.items())
        structs.append(f"struct({text_literal(column)} AS {label_col}{fields_sql})")
    agg_df = rows.groupBy(*by).agg(
        expr(f"array({', '.join(structs)})").alias("_records")
    )
    return agg_df.select(*by, inline("_records"))


def summarize(
    rows: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    statistics: Statistics = MOMENTS,
) -> DataFrame:
    """Compute statistics over finite values per group and ``measure``. Supports streaming."""
    finite_df = finite_or_null(drop_incomplete(rows, by), measures)
    return aggregate_per_column(
        finite_df, "measure", expand_column_statistics(measures, statistics), by
    )


def value_ranges(summary_df: DataFrame) -> Ranges:
    """Collect the min and max from an ungrouped summary, which has one row per measure."""
    bounds = summary_df.select("measure", "min_value", "max_value").collect()
    return {measure: (low, high) for measure, low, high in bounds}


def with_quartiles(
    summary_df: DataFrame,
    rows: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    ranked: Mapping[str, OrderStatistics] | None = None,
) -> DataFrame:
    """Add exact quartiles to the summary of ``rows``.

    For ungrouped summaries, pass precomputed quartile order statistics as ``ranked`` to skip
    the scans.
    """
    keys = [*by, "measure"]
    if by:
        result_df = summary_df.join(
            grouped_quantiles(unpivot_finite_values(rows, measures, by), keys),
            keys,
            "left",
        )
    else:
        result_df = summary_df.withColumns(
            _build_quartile_literals(rows, measures, ranked)
        )
    stat_cols = [
        "value_count",
        "mean",
        "deviation",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return result_df.select(*keys, *stat_cols)


def _build_quartile_literals(
    rows: DataFrame,
    measures: Sequence[str],
    ranked: Mapping[str, OrderStatistics] | None,
) -> dict[str, Column]:
    """Build expressions that look up each ungrouped quartile by ``measure``."""
    ranked = ranked or rank_columns(rows, measures, QUARTILES.values())

    def build_quantile_expr(probability: float) -> Column:
        literals = {
            name: double_literal(ranked[name].quantile(probability))
            for name in measures
        }
        return expr(choice("measure", literals))

    return {
        name: build_quantile_expr(probability)
        for name, probability in QUARTILES.items()
    }


def describe(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, range and exact quartiles per group and ``measure``."""
    return with_quartiles(
        summarize(rows, measures, by, WIDE_MOMENTS), rows, measures, by
    )


def build_presence_flags(rows: DataFrame) -> dict[str, Column]:
    """Build a ``<name>_present`` flag for each column: 0 if null or NaN, otherwise 1."""
    flags = {}
    for name, dtype in rows.dtypes:
        value_sql = (
            f"nanvl({quoted(name)}, NULL)" if dtype in FLOAT_TYPES else quoted(name)
        )
        flags[f"{name}_present"] = expr(f"nvl2({value_sql}, 1L, 0L)")
    return flags


def table_info(rows: DataFrame, tallies: DataFrame | None = None) -> DataFrame:
    """Return one row per column with its index, data type, and present and missing counts.

    To avoid scanning ``rows``, pass ``tallies`` with pre-aggregated ``records`` counts and sums
    of the ``build_presence_flags`` columns.
    """
    if tallies is None:
        source_df, total_sql = nan_as_null(rows), "count(*)"
        present_sql = {name: f"count({quoted(name)})" for name in rows.columns}
    else:
        source_df, total_sql = tallies, "nvl(sum(records), 0)"
        present_sql = {
            name: f"nvl(sum({quoted(name + '_present')}), 0)" for name in rows.columns
        }
    statistics = {
        name: {
            "column_no": str(i),
            "data_type": text_literal(dtype),
            "total_rows": total_sql,
            "present": present_sql[name],
            "missing": f"{total_sql} - {present_sql[name]}",
        }
        for i, (name, dtype) in enumerate(rows.dtypes)
    }
    return aggregate_per_column(source_df, "column_name", statistics)


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, adding ``copies`` (occurrences) and ``missing`` (null or NaN count)."""
    columns = [quoted(name) for name in rows.columns]
    distinct_df = nan_as_null(rows).groupBy(*columns).agg(count("*").alias("copies"))
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in columns)
    return distinct_df.withColumn("missing", expr(null_count_sql))


def gaps_and_repeats(
    rows: DataFrame, more: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row counting total rows, missing values, incomplete rows and duplicate rows.

    ``more`` adds SQL aggregates over the ``count_copies`` output, computed in the same pass.
    """
    aggregates = {
        "total_rows": "sum(copies)",
        "missing_cells": "sum(copies * missing)",
        "incomplete_rows": "sum(copies) FILTER (WHERE missing > 0)",
        "duplicate_rows": "sum(copies - 1)",
        **(more or {}),
    }
    agg_exprs = [f"nvl({sql}, 0) AS {name}" for name, sql in aggregates.items()]
    return count_copies(rows).selectExpr(*agg_exprs)


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Compute the exact distinct count of each column, excluding null and NaN."""
    dtypes = sorted({dtype for _, dtype in rows.dtypes})
    # Keep shuffled rows narrow: a column index plus one field per data type, not per column.
    stack_rows = []
    for i, (name, dtype) in enumerate(rows.dtypes):
        value_cols = [
            quoted(name) if t == dtype else f"CAST(NULL AS {t})" for t in dtypes
        ]
        stack_rows.append(", ".join([str(i), *value_cols]))
    distinct_df = (
        nan_as_null(rows)
        .selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
        .distinct()
    )
    index_col, *value_cols = distinct_df.columns
    non_null_df = distinct_df.dropna(how="all", subset=value_cols)
    statistics = {
        name: {"distinct_values": f"count_if({index_col} = {i})"}
        for i, name in enumerate(rows.columns)
    }
    return aggregate_per_column(non_null_df, "column_name", statistics)


def first_rows(rows: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Preview the first ``limit`` rows sorted by ``order_by``, numbered with ``row_no``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(limit).select(row_number.alias("row_no"), "*")
