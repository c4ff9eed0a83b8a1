"""Approximate quantiles and distinct counts from a single scan that shuffles only sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tilth.functions.sql import quoted
from tilth.operators.cleaning import finite_or_null, nan_as_null
from tilth.operators.profile import expand_column_statistics, aggregate_per_column
from tilth.operators.quantiles import QUARTILES

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# Smaller because streaming merges a whole batch's sketches in one task. Rank error is below 0.4%.
RUNNING_SKETCH_SIZE = 800

# A theta sketch retains 2^14 hashes. It is exact up to that count, with about 0.8% error beyond.
DISTINCT_SKETCH_BITS = 14

# Each sketch is about 200 kB, so one task cannot merge the output of a million tasks. Sketches are
# first merged in groups of this size.
SKETCHES_PER_MERGE = 1024

_QUANTILE_SKETCH = f"kll_sketch_agg_double({{0}}, {QUANTILE_SKETCH_SIZE})"
_RUNNING_SKETCH = f"kll_sketch_agg_double({{0}}, {RUNNING_SKETCH_SIZE})"


def _sketch_quantiles_sql(
    sketch: str, count: str, shares: Mapping[str, float]
) -> dict[str, str]:
    """Build SQL for each named quantile of a sketch of ``count`` values; null if it is empty."""
    return {
        name: f"if({count} > 0, kll_sketch_get_quantile_double({sketch}, {probability}D), NULL)"
        for name, probability in shares.items()
    }


# Streaming statistics for ``summarize``. Spark reuses one sketch for a column's three quartiles.
RUNNING_QUARTILES = _sketch_quantiles_sql(_RUNNING_SKETCH, "count({0})", QUARTILES)


def _aggregate_partition_groups(
    rows: DataFrame, columns: Sequence[str], figures: str
) -> DataFrame:
    """Return one row per partition group, with a struct of ``figures`` aggregates per column."""
    group_id = expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}")
    structs = [
        expr(f"struct({figures.format(quoted(name))})").alias(name) for name in columns
    ]
    return rows.withColumn("_group", group_id).groupBy("_group").agg(*structs)


def estimate_quantiles(
    rows: DataFrame, measures: Sequence[str], shares: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Estimate quantiles of each ``measure``'s finite values, with exact count, min and max."""
    agg_sql = (
        _QUANTILE_SKETCH
        + " AS kll, count({0}) AS size, min({0}) AS low, max({0}) AS high"
    )
    merge_sql = f"kll_merge_agg_double({{0}}.kll, {QUANTILE_SKETCH_SIZE})"
    statistics = {
        "value_count": "nvl(sum({0}.size), 0)",
        "min_value": "min({0}.low)",
        **_sketch_quantiles_sql(merge_sql, "sum({0}.size)", shares),
        "max_value": "max({0}.high)",
    }
    partial_df = _aggregate_partition_groups(
        finite_or_null(rows, measures), measures, agg_sql
    )
    return aggregate_per_column(
        partial_df, "measure", expand_column_statistics(measures, statistics)
    )


def estimated_quantiles(
    rows: DataFrame, column: str, shares: Sequence[float]
) -> list[float] | None:
    """Approximate ``exact_quantiles`` in a single scan."""
    probabilities = {
        f"quantile_{i}": probability for i, probability in enumerate(shares)
    }
    estimates = estimate_quantiles(rows, [column], probabilities).first()
    return (
        [estimates[name] for name in probabilities] if estimates.value_count else None
    )


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's non-missing count (``present``) and approximate distinct count.

    The estimate depends only on the set of values, not on row order or duplicates.
    """
    # Hash the values first, because theta sketches ignore empty strings.
    hashes = [
        "nvl2({0}, xxhash64({0}), NULL) AS {0}".format(quoted(name))
        for name in rows.columns
    ]
    hashed_df = nan_as_null(rows).selectExpr(*hashes)
    agg_sql = f"count({{0}}) AS size, theta_sketch_agg({{0}}, {DISTINCT_SKETCH_BITS}) AS theta"
    merge_sql = f"theta_union_agg({{0}}.theta, {DISTINCT_SKETCH_BITS})"
    statistics = {
        "present": "nvl(sum({0}.size), 0)",
        "distinct_estimate": f"theta_sketch_estimate({merge_sql})",
    }
    partial_df = _aggregate_partition_groups(hashed_df, rows.columns, agg_sql)
    return aggregate_per_column(
        partial_df, "column_name", expand_column_statistics(rows.columns, statistics)
    )
