"""Measure distribution drift with the exact two-sample Kolmogorov-Smirnov (KS) distance.

Values are first binned into the cells of an ordered grid. The counts give the gap between the two
empirical CDFs at each cell boundary, and an upper bound on the gaps within each cell. Only cells
whose bound exceeds every boundary gap are candidates, so only their values are shuffled and sorted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest

from tilth.functions.sql import string_array_literal
from tilth.operators.cleaning import unpivot_finite_values
from tilth.operators.lookups import Lookup
from tilth.operators.numbering import running_totals
from tilth.workspace import pin, checkpoint_with_metric

SIDES = ["stored", "feed"]

# Even without drift, samples of size n have a KS distance of about 1 / sqrt(n). To keep each cell's
# share of the sample below that, each power of two is split into GRID_FINENESS * sqrt(n) cells.
# This setting affects performance only, not results.
GRID_FINENESS = 8

# The grid starts at 2 ** -_LOWEST_POWER, which is below the smallest positive double.
_LOWEST_POWER = 1075


def value_counts(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count ``records`` per ``measure`` and finite ``value``. Results can be merged by union."""
    values_df = unpivot_finite_values(rows, measures)
    return values_df.groupBy("measure", "value").agg(count("*").alias("records"))


def compare_distributions(
    stored: DataFrame, feed: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return counts, means and KS ``distance`` per ``measure`` for two ``value_counts`` results.

    The distance is the maximum absolute gap between the empirical CDFs, or null if either side has
    no values. ``stored`` is computed once, and ``feed`` is read up to twice.
    """
    stored, stored_count = checkpoint_with_metric(stored, expr("nvl(sum(records), 1)"))
    cells_per_power = math.ceil(
        GRID_FINENESS * math.sqrt(stored_count / max(len(measures), 1))
    )
    combined_df = stored.selectExpr(
        "measure", "value", "records AS stored", "0L AS feed"
    ).union(feed.selectExpr("measure", "value", "0L", "records"))
    cell_sql = (
        f"signum(value) * (log2(abs(value)) + {_LOWEST_POWER}) * {cells_per_power}"
    )
    binned_df = combined_df.withColumn("cell", expr(f"nvl(bigint({cell_sql}), 0)"))

    cells = pin(
        running_totals(
            pin(_compute_cell_stats(binned_df, cells_per_power)),
            ["measure"],
            ["cell"],
            SIDES,
        )
    )
    agg_exprs = [
        *(f"sum({side}) AS {side}_count" for side in SIDES),
        *(
            f"sum({side}_mean * try_divide({side}, {side}_total)) AS {side}_mean"
            for side in SIDES
        ),
        f"max(abs({_cdf_gap_sql('stored_so_far', 'feed_so_far')})) AS distance",
    ]
    boundary_stats = Lookup(
        cells.groupBy("measure").agg(*map(expr, agg_exprs)), ["measure"]
    )
    interior_gaps_df = _compute_max_cdf_gap(
        _find_candidate_cells(boundary_stats.attach(cells)), binned_df
    )

    measures_df = stored.sparkSession.sql(
        f"SELECT explode({string_array_literal(measures)}) AS measure"
    )
    comparison_df = boundary_stats.attach(measures_df, "left").join(
        interior_gaps_df, "measure", "left"
    )
    result_df = comparison_df.withColumn("distance", greatest("distance", "gap")).drop(
        "gap"
    )
    return result_df.fillna(0, ["stored_count", "feed_count"])


def _cdf_gap_sql(stored: str, feed: str) -> str:
    """Build SQL for the stored CDF minus the feed CDF, given their cumulative count expressions."""
    return f"try_divide({stored}, stored_total) - try_divide({feed}, feed_total)"


def _compute_cell_stats(binned_df: DataFrame, cells_per_power: int) -> DataFrame:
    """Compute each side's count and mean, and whether values ``differ``, per measure and cell."""
    # Scale down values with magnitude above 1 before summing to avoid overflow.
    scale_sql = f"if(abs(cell) > {_LOWEST_POWER * cells_per_power}, pow(2, 64), 1)"
    agg_exprs = ["min(value) < max(value) AS differ"]
    for side in SIDES:
        mean_sql = (
            f"try_divide(sum(value / {scale_sql} * {side}), sum({side})) * {scale_sql}"
        )
        clamped_mean_sql = f"greatest(min(value), least(max(value), {mean_sql}))"
        agg_exprs += [f"sum({side}) AS {side}", f"{clamped_mean_sql} AS {side}_mean"]
    return binned_df.groupBy("measure", "cell").agg(*map(expr, agg_exprs))


def _find_candidate_cells(cells: DataFrame) -> Lookup:
    """Find cells whose CDF gap may exceed ``distance``, with each side's count before the cell."""
    preceding_counts = {
        f"{side}_before": expr(f"{side}_so_far - {side}") for side in SIDES
    }
    # The gap is largest when all of one side's values in the cell sort before all of the other's.
    upper_bound = _cdf_gap_sql("stored_so_far", "feed_before")
    lower_bound = _cdf_gap_sql("stored_before", "feed_so_far")
    is_candidate = f"differ AND ({upper_bound} > distance OR {lower_bound} < -distance)"
    output_columns = [
        "measure",
        "cell",
        *preceding_counts,
        "stored_total",
        "feed_total",
    ]
    return Lookup(
        cells.withColumns(preceding_counts).where(is_candidate).select(output_columns),
        ["measure", "cell"],
    )


def _compute_max_cdf_gap(cells: Lookup, binned_df: DataFrame) -> DataFrame:
    """Compute the maximum absolute CDF ``gap`` per ``measure`` within the given cells."""
    grouped_values = cells.attach(binned_df).groupBy(*cells.key, "value")
    counts_df = grouped_values.agg(*(F.sum(side).alias(side) for side in SIDES))
    running_counts_df = running_totals(counts_df, cells.key, ["value"], SIDES)
    cumulative_df = cells.attach(running_counts_df.drop("stored_total", "feed_total"))
    gap_sql = _cdf_gap_sql(*(f"{side}_before + {side}_so_far" for side in SIDES))
    return cumulative_df.groupBy("measure").agg(expr(f"max(abs({gap_sql})) AS gap"))
