"""Gaussian kernel density estimation (KDE) at a constant cost per value.

Evaluating the kernel at every grid point costs 200 exponentials per value. Instead, let ``d`` and
``z`` be the offsets, in bandwidths, of a value and a grid point from the centre of a narrow cell:

    exp(-(z - d)^2 / 2) = exp(-z^2 / 2) * sum over k of z^k / k! * (d^k * exp(-d^2 / 2))

The last factor is independent of the grid point, so it is pre-aggregated per cell and only cells
are evaluated on the grid. This follows the fast Gauss transform (Greengard and Strain, 1991).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from tilth.operators.cleaning import unpivot_finite_values
from tilth.operators.lookups import Lookup
from tilth.operators.profile import WIDE_MOMENTS, summarize

CELLS_PER_BANDWIDTH = 8

# Beyond this many bandwidths the kernel underflows a double and the series may overflow.
KERNEL_CUTOFF = 40

# Number of series terms. EXACT_TERMS keeps the relative error below 1e-12 within twelve
# bandwidths; PLOT_TERMS keeps the error below 0.1% of the curve's peak.
EXACT_TERMS = 14
PLOT_TERMS = 5


def density_curves(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    num_points: int = 200,
    margin: float = 0.0,
    terms: int = EXACT_TERMS,
    summary: DataFrame | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Estimate the ``density`` at each grid ``point`` (coordinate ``x``) per measure and group.

    The bandwidth follows Scott's rule. All groups share a measure's grid, which spans its finite
    values plus ``margin`` bandwidths on each side. Groups with fewer than two distinct values are
    omitted. Each row also includes the curve's ``bandwidth``, ``value_count`` and grid ``span``.
    A precomputed ``summary`` of the same measures and groups avoids the first scan, and ``cells``
    from ``density_cells`` avoids the second.
    """
    key_cols = ["measure", *by]
    summary = summarize(df, measures, by, WIDE_MOMENTS) if summary is None else summary
    curve_params = Lookup(_compute_curve_params(summary, key_cols, margin), key_cols)
    if cells is None:
        cells = _compute_cell_sums(
            curve_params.attach(unpivot_finite_values(df, measures, by)),
            key_cols,
            terms,
        )

    series_sql = f"sum_{terms - 1}"
    for k in range(terms - 1, 0, -1):
        series_sql = f"sum_{k - 1} + z * {1 / k}D * ({series_sql})"
    grid_df = curve_params.attach(cells).selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point"
    )
    x_sql = f"start + point * span / {num_points - 1}"
    kernel_sql = (
        f"if(abs(z) < {KERNEL_CUTOFF}, exp(-z * z / 2) * greatest({series_sql}, 0), 0)"
    )
    kernel_sums_df = (
        grid_df.withColumn("z", expr(f"({x_sql} - min_value) / bandwidth - centre"))
        .groupBy(*curve_params.table.columns, "point")
        .agg(expr(f"sum({kernel_sql}) AS kernels"))
    )
    return kernel_sums_df.selectExpr(
        *key_cols,
        "point",
        f"{x_sql} AS x",
        f"kernels / value_count / bandwidth / {math.sqrt(math.tau)}D AS density",
        "bandwidth",
        "value_count",
        "span",
    )


def density_cells(
    df: DataFrame, measures: Sequence[str], summary: DataFrame
) -> DataFrame:
    """Precompute ungrouped cell sums, reusable for any grid and up to ``EXACT_TERMS`` terms."""
    key_cols = ["measure"]
    curve_params = Lookup(
        _compute_curve_params(summary, key_cols, margin=0.0), key_cols
    )
    return _compute_cell_sums(
        curve_params.attach(unpivot_finite_values(df, measures)), key_cols, EXACT_TERMS
    )


def _compute_curve_params(
    summary: DataFrame, key_cols: Sequence[str], margin: float
) -> DataFrame:
    """Return each curve's value count, minimum, ``bandwidth``, and grid ``start`` and ``span``."""
    stats_df = summary.withColumn(
        "bandwidth", expr("nvl(deviation * pow(value_count, -0.2D), 0)")
    )
    measure_window = Window.partitionBy("measure")
    start = expr(f"min(min_value - {margin}D * bandwidth)").over(measure_window)
    end = expr(f"max(max_value + {margin}D * bandwidth)").over(measure_window)
    grids_df = stats_df.withColumns({"start": start, "span": end - start})
    overflow_error = (
        "raise_error('the range of ' || measure || ' is too wide for a double')"
    )
    has_bandwidth = f"if(span < double('inf'), bandwidth > 0, {overflow_error})"
    curves_df = grids_df.where(f"min_value < max_value AND {has_bandwidth}")
    return curves_df.select(
        *key_cols, "value_count", "min_value", "bandwidth", "start", "span"
    )


def _compute_cell_sums(
    values_df: DataFrame, key_cols: Sequence[str], terms: int
) -> DataFrame:
    """Return ``centre`` and each ``sum_k``, the sum of d^k * exp(-d^2 / 2), per curve and cell."""
    scaled_df = values_df.selectExpr(
        *key_cols, "(value - min_value) / bandwidth AS place"
    )
    binned_df = scaled_df.withColumn(
        "cell", expr(f"bigint(place * {CELLS_PER_BANDWIDTH} + 0.5D)")
    )
    centre_sql = f"cell * {1 / CELLS_PER_BANDWIDTH}D"
    offsets_df = binned_df.withColumn("d", expr(f"place - {centre_sql}"))
    weighted_df = offsets_df.withColumn("weight", expr("exp(-0.5D * d * d)"))
    sum_exprs = [expr(f"sum(weight{' * d' * k}) AS sum_{k}") for k in range(terms)]
    return (
        weighted_df.groupBy(*key_cols, "cell")
        .agg(*sum_exprs)
        .withColumn("centre", expr(centre_sql))
    )
