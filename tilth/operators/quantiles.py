"""Exact quantiles without sorting or collecting the full dataset.

Spark's ``percentile`` holds every distinct value of a group in one task. Instead, each scan here
counts values per cell (histogram bucket) of an ordered grid to locate the cell containing a target
rank. The next scan subdivides that cell, until it has one distinct value or is small enough to
sort. Each scan narrows the range by a factor of ``CELLS`` and shuffles only counts, so a trillion
values take about four scans, and heavy skew (one value in a third of the rows) is not a problem.
"""

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from tilth.functions.numbers import finite
from tilth.functions.sql import number_literal
from tilth.operators.lookups import Lookup

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
CELLS = 4096
SORTABLE_ROWS = 20_000

# The initial grid is log-scale, so the value range need not be known. It has 128 cells per power
# of two, starting below the smallest double, and is mirrored for negative values.
_LOG_SCALE_CELL_SQL = (
    "nvl(int(signum(value) * (log2(abs(double(value))) + 1075) * 128), 0)"
)

# Returns a column's quantiles at the given probabilities, or None if it has no finite values.
QuantileFinder = Callable[[DataFrame, str, Sequence[float]], list[float] | None]


def _equal_width_cell_sql(low: str, high: str) -> str:
    """Build SQL for the equal-width cell index between same-sign bounds; null if they are equal."""
    return f"int(try_divide(value - {low}, {high} - {low}) * {CELLS - 1})"


def _count_cells(values: DataFrame, cell: str, by: Sequence[str]) -> DataFrame:
    """Compute the min, max and count of ``value`` per group and cell."""
    agg_exprs = ["min(value) AS low", "max(value) AS high", "count(*) AS size"]
    return (
        values.groupBy(*by, expr(f"{cell} AS cell"))
        .agg(*map(expr, agg_exprs))
        .drop("cell")
    )


class _Cell(NamedTuple):
    """A bucket of all ``size`` values from ``low`` to ``high`` in input column ``series``."""

    series: int
    low: float
    high: float
    size: int

    def narrow(self, grid: Iterable["_Cell"], place: int) -> tuple["_Cell", int]:
        """Return the subcell containing sorted offset ``place``, and the offset within it."""
        for subcell in grid:
            if subcell.series == self.series and subcell.low >= self.low:
                if place < subcell.size:
                    return subcell, place
                place -= subcell.size
        raise RuntimeError("the table changed between two scans")


@dataclass(frozen=True)
class OrderStatistics:
    """A column's value ``count`` and its values at selected zero-based ranks."""

    count: int
    value_at: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Return the linearly interpolated quantile, or None if there are no values."""
        if not self.count:
            return None
        bounds = [
            self.value_at[rank]
            for rank in _interpolation_ranks(probability, self.count)
        ]
        return float(np.quantile(bounds, probability * (self.count - 1) % 1))


def _interpolation_ranks(probability: float, count: int) -> tuple[int, int]:
    position = probability * (count - 1)
    return math.floor(position), math.ceil(position)


def compute_order_statistics(
    rows: DataFrame,
    value_cols: Sequence[Column],
    get_ranks: Callable[[int], Iterable[int]],
) -> list[OrderStatistics]:
    """Find the values at ranks ``get_ranks(count)`` in finite-valued columns of the same type.

    All columns share the same scans. The data collected per scan is bounded by the grid size or
    by ``SORTABLE_ROWS`` per rank, regardless of table size.
    """
    values = rows.select(
        posexplode(array(*value_cols)).alias("series", "value")
    ).dropna()
    grid = _collect_grid_cells(values, _LOG_SCALE_CELL_SQL)
    order_stats, searches = [], {}
    for series in range(len(value_cols)):
        count = sum(cell.size for cell in grid if cell.series == series)
        order_stats.append(OrderStatistics(count))
        for rank in get_ranks(count) if count else ():
            searches[series, rank] = _Cell(series, -math.inf, math.inf, count).narrow(
                grid, rank
            )

    while unresolved_cells := {
        cell for cell, _ in searches.values() if cell.low < cell.high
    }:
        grid = _subdivide_cells(values, unresolved_cells)
        for search_key, (cell, offset) in searches.items():
            if cell in unresolved_cells:
                searches[search_key] = cell.narrow(grid, offset)

    for (series, rank), (cell, _) in searches.items():
        order_stats[series].value_at[rank] = cell.low
    return order_stats


def _collect_grid_cells(values: DataFrame, cell: str) -> list[_Cell]:
    return sorted(
        _Cell(*row) for row in _count_cells(values, cell, ["series"]).collect()
    )


def _subdivide_cells(values: DataFrame, cells: Collection[_Cell]) -> list[_Cell]:
    """Subdivide cells in one scan, down to individual values if all are small enough to sort."""
    bounds = _series_cell_bounds_sql(cells)
    in_range_df = values.where(
        " OR ".join(f"value BETWEEN {low} AND {high}" for low, high in bounds)
    )
    if all(cell.size <= SORTABLE_ROWS for cell in cells):
        return sorted(
            _Cell(series, value, value, 1) for series, value in in_range_df.collect()
        )
    cases = [
        f"WHEN value BETWEEN {low} AND {high} THEN {i * CELLS} + {_equal_width_cell_sql(low, high)}"
        for i, (low, high) in enumerate(bounds)
    ]
    return _collect_grid_cells(in_range_df, f"CASE {' '.join(cases)} END")


def _series_cell_bounds_sql(cells: Collection[_Cell]) -> list[tuple[str, str]]:
    """Build SQL for the bounds of the nth cell in a row's series, for each n; null if absent.

    With many series, one condition per cell would generate code too large for the JVM to compile.
    """
    series_ids = range(max(cell.series for cell in cells) + 1)
    cells_by_series = [
        sorted(cell for cell in cells if cell.series == i) for i in series_ids
    ]
    bounds = []
    for nth_cells in zip_longest(*cells_by_series):
        lows = ", ".join(
            number_literal(cell.low) if cell else "NULL" for cell in nth_cells
        )
        highs = ", ".join(
            number_literal(cell.high) if cell else "NULL" for cell in nth_cells
        )
        bounds.append((f"get(array({lows}), series)", f"get(array({highs}), series)"))
    return bounds


def rank_columns(
    rows: DataFrame, columns: Sequence[str], shares: Collection[float]
) -> dict[str, OrderStatistics]:
    """Compute order statistics of each column's finite values for the quantiles at ``shares``."""

    def get_ranks(count: int) -> list[int]:
        return [
            rank
            for probability in shares
            for rank in _interpolation_ranks(probability, count)
        ]

    return dict(
        zip(
            columns,
            compute_order_statistics(rows, list(map(finite, columns)), get_ranks),
        )
    )


def exact_quantiles(
    rows: DataFrame, column: str, shares: Sequence[float]
) -> list[float] | None:
    """Return linearly interpolated quantiles of a column's finite values; None if it has none."""
    stats = rank_columns(rows, [column], shares)[column]
    return (
        [stats.quantile(probability) for probability in shares] if stats.count else None
    )


def grouped_quantiles(
    values: DataFrame, by: Sequence[str], shares: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the finite ``value`` column per group.

    The search state stays in a DataFrame, so it scales to any number of groups. It has one row per
    group and target ``rank``, with the containing cell and the offset (``place``) within it.
    """
    positions = {
        name: f"{probability}D * (total - 1)" for name, probability in shares.items()
    }
    ranks_sql = ", ".join(f"floor({pos}), ceil({pos})" for pos in positions.values())
    cells = _count_cells(values, _LOG_SCALE_CELL_SQL, by)
    cells = cells.withColumn("total", F.sum("size").over(Window.partitionBy(*by)))
    cells = _with_rows_before(cells, by)
    cells = cells.selectExpr(
        "*", f"explode(array_distinct(array({ranks_sql}))) AS rank"
    )
    lookup = Lookup(
        _filter_cells_containing_rank(cells.withColumn("place", col("rank"))), by
    )

    target = [*by, "total", "rank", "place"]
    while not lookup.table.where(f"low < high AND size > {SORTABLE_ROWS}").isEmpty():
        lookup = Lookup(
            _refine_search_cells(
                lookup, values, target, _equal_width_cell_sql("low", "high")
            ),
            by,
        )
    order_stats_df = _refine_search_cells(lookup, values, target, "value")

    def build_quantile_sql(pos: str) -> str:
        lower, upper = (
            f"max(if(rank = {func}({pos}), low, NULL))" for func in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({pos} % 1)"

    quantiles = [
        expr(build_quantile_sql(pos)).alias(name) for name, pos in positions.items()
    ]
    return order_stats_df.groupBy(*by, "total").agg(*quantiles).drop("total")


def _refine_search_cells(
    lookup: Lookup, values: DataFrame, target: Sequence[str], cell: str
) -> DataFrame:
    """Replace each search cell with the subcell containing its target rank."""
    in_range_df = lookup.attach(values).where("value BETWEEN low AND high")
    return _filter_cells_containing_rank(
        _with_rows_before(_count_cells(in_range_df, cell, target), target)
    )


def _with_rows_before(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("low")
    return cells.withColumn("before", F.sum("size").over(window) - col("size"))


def _filter_cells_containing_rank(cells: DataFrame) -> DataFrame:
    """Keep cells containing their target offset ``place``, making it relative to the cell start."""
    rebased_df = cells.withColumn("place", expr("place - before")).drop("before")
    return rebased_df.where("place >= 0 AND place < size")
