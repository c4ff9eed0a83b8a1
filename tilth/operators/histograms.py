"""Equal-width histograms of single measures, of groups and of pairs of measures."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tilth.functions.sql import choice, double_literal, quoted, string_array_literal
from tilth.operators.cleaning import drop_incomplete, finite_or_null
from tilth.operators.profile import Ranges
from tilth.operators.quantiles import OrderStatistics, rank_columns

# Automatic binning uses the minimum, first quartile, third quartile and maximum.
BIN_QUANTILES = [0, 0.25, 0.75, 1]


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``. The last bin includes its upper edge."""

    low: float
    high: float
    count: int

    @classmethod
    def spanning(cls, low: float | None, high: float | None, count: int) -> "Bins":
        """Create bins over a value range, using a range of width 1 for constant or empty data."""
        if low == high:
            return cls((low or 0.0) - 0.5, (high or 0.0) + 0.5, count)
        if math.isinf(high - low):
            raise OverflowError(
                f"the range from {low} to {high} is too wide for a double"
            )
        return cls(low, high, count)

    @property
    def width(self) -> float:
        return (self.high - self.low) / self.count

    def edge(self, index: str) -> str:
        """Return SQL for a bin's lower edge, or for ``high`` when ``index`` equals ``count``."""
        lower_edge = (
            f"{double_literal(self.low)} + ({index}) * {double_literal(self.width)}"
        )
        return f"if({index} = {self.count}, {double_literal(self.high)}, {lower_edge})"

    def index(self, value: str) -> str:
        """Return SQL for the index of the last bin whose lower edge does not exceed ``value``.

        Division is accurate to within one bin, and a comparison with the rounded edge corrects it.
        Falls back to a binary search over the edges when bins are so narrow that edges coincide.
        """
        last_index = self.count - 1
        if self.width < 8 * math.ulp(max(abs(self.low), abs(self.high))):
            steps = ", ".join(
                str(1 << bit) for bit in range(self.count.bit_length(), -1, -1)
            )
            can_advance = (
                f"at + step <= {last_index} AND {self.edge('at + step')} <= {value}"
            )
            index_sql = f"aggregate(array({steps}), 0, (at, step) -> if({can_advance}, at + step, at))"
        else:
            offset = (
                f"({value} - {double_literal(self.low)}) / {double_literal(self.width)}"
            )
            nearest_edge = f"least(int({offset} + 0.5D), {last_index})"
            index_sql = f"{nearest_edge} - int({value} < {self.edge(nearest_edge)})"
        return f"nvl2({value}, {index_sql}, NULL)"


def build_equal_width_bins(ranges: Ranges, bin_count: int) -> dict[str, Bins]:
    """Build ``bin_count`` bins per measure, from its minimum to its maximum finite value."""
    return {
        measure: Bins.spanning(low, high, bin_count)
        for measure, (low, high) in ranges.items()
    }


def automatic_bin_count(sample_size: int, value_range: float, iqr: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis (capped at 2 sqrt(n)) bin counts."""
    if not value_range:
        return 1
    fd_count = value_range * sample_size ** (1 / 3) / (2 * iqr) if iqr else math.inf
    return math.ceil(
        max(math.log2(sample_size) + 1, min(fd_count, 2 * math.sqrt(sample_size)))
    )


def automatic_bins(
    df: DataFrame,
    measures: Sequence[str],
    order_stats: Mapping[str, OrderStatistics] | None = None,
) -> dict[str, Bins]:
    """Choose bins for each measure based on the count and spread of its finite values.

    Pass ``order_stats`` precomputed at ``BIN_QUANTILES`` to avoid scanning ``df``.
    """
    bins, order_stats = {}, order_stats or rank_columns(df, measures, BIN_QUANTILES)
    for measure in measures:
        low, q1, q3, high = (
            order_stats[measure].quantile(q) or 0.0 for q in BIN_QUANTILES
        )
        bin_count = automatic_bin_count(order_stats[measure].count, high - low, q3 - q1)
        bins[measure] = Bins.spanning(low, high, bin_count)
    return bins


def _binned(
    df: DataFrame, bins: Mapping[str, Bins], by: Sequence[str] = ()
) -> DataFrame:
    """Select the ``by`` columns and replace each measure with its bin index."""
    clean_df = finite_or_null(drop_incomplete(df, by), list(bins))
    index_exprs = [
        f"{bins[name].index(quoted(name))} AS {quoted(name)}" for name in bins
    ]
    return clean_df.selectExpr(*by, *index_exprs)


def joint_counts(df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Count rows per combination of bins as ``_rows``. Missing values get a null bin."""
    return (
        _binned(df, bins).groupBy(*map(quoted, bins)).agg(F.count("*").alias("_rows"))
    )


def histograms(
    df: DataFrame,
    bins: Mapping[str, Bins],
    by: Sequence[str] = (),
    joint: DataFrame | None = None,
) -> DataFrame:
    """Return every ``bin`` with its edges and ``records`` count, per non-empty measure and group.

    For ungrouped histograms, pass the ``joint_counts`` of the same bins to avoid scanning ``df``.
    """
    key = ["measure", *by]
    binned_df = (
        _binned(df, bins, by).withColumn("_rows", lit(1)) if joint is None else joint
    )
    unpivoted_df = binned_df.unpivot(
        [*by, "_rows"], list(bins), "measure", "filled_bin"
    )
    grouped = unpivoted_df.where("filled_bin IS NOT NULL").groupBy(*key, "filled_bin")
    counts = grouped.agg(expr("nvl(sum(_rows), 0) AS count"))

    def build_edge_sql(index: str) -> str:
        return choice("measure", {name: bins[name].edge(index) for name in bins})

    # Fill gaps: each non-empty bin emits the empty bins after it; the first also emits leading ones.
    window = Window.partitionBy(*key).orderBy("filled_bin")
    start = when(row_number().over(window) == 1, 0).otherwise(col("filled_bin"))
    bin_count = choice("measure", {name: bins[name].count for name in bins})
    end = coalesce(lead("filled_bin").over(window), expr(bin_count))
    bin_ranges = counts.withColumn("_bins", sequence(start, end - 1))
    return bin_ranges.withColumn("bin", explode("_bins")).selectExpr(
        *key,
        "bin",
        f"{build_edge_sql('bin')} AS lower_edge",
        f"{build_edge_sql('bin + 1')} AS upper_edge",
        "if(bin = filled_bin, count, 0) AS records",
    )


def pair_histograms(
    df: DataFrame, bins: Mapping[str, Bins], joint: DataFrame | None = None
) -> DataFrame:
    """Count the ``records`` in each non-empty 2D histogram cell for every pair of measures.

    This replaces a scatter matrix for tables with too many rows to plot. Pass the
    ``joint_counts`` of the same bins to avoid scanning ``df``.
    """
    names = list(bins)
    pairs = [
        f"struct({x} AS x, {y} AS y, {quoted(names[x])} AS x_bin, {quoted(names[y])} AS y_bin)"
        for x, y in combinations(range(len(names)), 2)
    ]
    # Pre-aggregate rows with identical bins before exploding to one row per pair.
    joint_df = joint_counts(df, bins) if joint is None else joint
    pairs_df = joint_df.selectExpr(
        f"inline(array({', '.join(pairs)}))", "_rows"
    ).dropna()
    counts = pairs_df.groupBy("x", "y", "x_bin", "y_bin").agg(
        F.sum("_rows").alias("records")
    )
    measure_exprs = [
        f"{string_array_literal(names)}[{axis}] AS {axis}_measure" for axis in "xy"
    ]
    return counts.selectExpr(*measure_exprs, "x_bin", "y_bin", "records")
