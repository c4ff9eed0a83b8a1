"""Second moments of encoded features, computed without materializing one-hot indicators.

For the few input columns, each task computes centred moments with matrix products, and Spark
merges them (Chan, Golub and LeVeque, 1983). Moments involving indicators are derived from counts
and sums per combination of categories. Missing values are handled by pairwise deletion.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tilth.functions.blocks import MOMENT_COLUMNS, partial_moments
from tilth.functions.numbers import finite
from tilth.functions.sql import double_literal
from tilth.operators.encoding import Encoding
from tilth.operators.profile import Ranges
from tilth.records import to_ddl
from tilth.workspace import pin

# Each measure is scaled so that its largest magnitude is about two to this power. This keeps sums
# of squares from overflowing, and the squares of much smaller values from underflowing to zero.
_WORKING_EXPONENT = 480


def _compute_scale_factors(
    rows: DataFrame, measures: Sequence[str], bounds: Ranges | None
) -> list[float]:
    """Return a scale factor per measure, using powers of two so that no precision is lost."""
    if bounds is None:
        max_magnitudes = rows.agg(
            *(F.max(F.abs(finite(name))) for name in measures)
        ).first()
    else:
        max_magnitudes = [
            max(abs(bound or 0) for bound in bounds[name]) for name in measures
        ]
    return [
        2.0 ** min(_WORKING_EXPONENT - math.frexp(value or 1)[1], 1000)
        for value in max_magnitudes
    ]


def _merge_moments(partials_df: DataFrame) -> DataFrame:
    """Merge partial moments, correcting for each partial mean's deviation from the overall mean."""
    pair_window = Window.partitionBy("pair")

    def compute_mean_shift(mean_column: str) -> Column:
        overall_mean = expr(f"sum(records * {mean_column})").over(pair_window) / F.sum(
            "records"
        ).over(pair_window)
        means_differ = F.min(mean_column).over(pair_window) < F.max(mean_column).over(
            pair_window
        )
        return when(means_differ, col(mean_column) - overall_mean).otherwise(0.0)

    agg_exprs = [
        "sum(records) AS records",
        "sum(records * x_mean) / sum(records) AS x_mean",
        "sum(records * y_mean) / sum(records) AS y_mean",
        "sum(x_squares + records * x_shift * x_shift) AS x_squares",
        "sum(y_squares + records * y_shift * y_shift) AS y_squares",
        "sum(products + records * x_shift * y_shift) AS products",
    ]
    shifted_df = partials_df.withColumns(
        {
            "x_shift": compute_mean_shift("x_mean"),
            "y_shift": compute_mean_shift("y_mean"),
        }
    )
    return shifted_df.groupBy("pair").agg(*map(expr, agg_exprs))


def _column_moments(numeric_df: DataFrame) -> np.ndarray:
    """Return matrices of pairwise counts, means, and centred sums of squares and products.

    Entry [i, j] describes column i over the rows where column j is also non-null.
    """
    width = len(numeric_df.columns)
    partials_df = numeric_df.select(
        *(col(name).cast("double") for name in numeric_df.columns)
    ).mapInArrow(
        partial(partial_moments, width=width),
        to_ddl({"pair": "bigint", **dict.fromkeys(MOMENT_COLUMNS, "double")}),
    )
    matrices = np.zeros((4, width, width))
    for row in _merge_moments(partials_df).collect():
        x, y = divmod(row.pair, width)
        matrices[:, x, y] = row.records, row.x_mean, row.x_squares, row.products
        matrices[:, y, x] = row.records, row.y_mean, row.y_squares, row.products
    return matrices


class Moments:
    """Moments of encoded rows, with each measure scaled by its entry in ``factors``.

    Columns are indexed in encoding order, so a measure's column index is also its feature index.
    Pass precomputed ``bounds`` for every measure to avoid the scan for the scale factors.
    """

    def __init__(
        self, rows: DataFrame, encoding: Encoding, bounds: Ranges | None = None
    ):
        self._spark = rows.sparkSession
        self._measures = range(len(encoding.measures))
        self._categories = range(len(encoding.measures), len(encoding.places))
        self.factors = _compute_scale_factors(rows, encoding.measures, bounds)
        scaled_measures = [
            finite(name) * factor
            for name, factor in zip(encoding.measures, self.factors)
        ]
        numeric_df = rows.select(*scaled_measures, *encoding.sizes)
        numeric_df = numeric_df.toDF(*(f"c{i}" for i in range(len(numeric_df.columns))))
        self.records, self.means, self.squares, self._products = _column_moments(
            numeric_df
        )
        self._cells = (
            pin(self._tallied(numeric_df, encoding)) if encoding.sizes else None
        )

    def _tallied(self, numeric_df: DataFrame, encoding: Encoding) -> DataFrame:
        """Aggregate non-null counts and centred measure sums per combination of category codes."""
        agg_exprs = [
            f"count({name}) AS count_{i}" for i, name in enumerate(numeric_df.columns)
        ]
        agg_exprs += [
            f"nvl(sum(c{m} - {double_literal(self.means[m, c])}), 0) AS sum_{m}_{c}"
            for m, c in product(self._measures, self._categories)
        ]
        aggregated_df = numeric_df.groupBy(*(f"c{c}" for c in self._categories)).agg(
            *map(expr, agg_exprs)
        )
        category_columns = zip(self._categories, encoding.sizes)
        feature_indices = {
            f"place_{c}": expr(encoding.place(name, f"c{c}"))
            for c, name in category_columns
        }
        return aggregated_df.withColumns(feature_indices)

    def _summed(self, entries: Sequence[tuple], *column_names: str) -> DataFrame:
        """Sum the (key, key, value) ``entries`` by key pair across all category combinations."""
        structs = ", ".join(
            f"struct({a} AS a, {b} AS b, double({c}) AS c)" for a, b, c in entries
        )
        exploded_df = self._cells.selectExpr(f"inline(array({structs}))").dropna()
        return exploded_df.groupBy("a", "b").agg(F.sum("c")).toDF(*column_names)

    def indicator_counts(self) -> DataFrame:
        """Return the ``count`` of rows with indicator ``x`` set and column ``other`` non-null."""
        column_indices = [*self._measures, *self._categories]
        entries = [
            (f"place_{c}", i, f"count_{i}")
            for c, i in product(self._categories, column_indices)
        ]
        return self._summed(entries, "x", "other", "count")

    def products(self) -> DataFrame:
        """Return the summed ``product`` of each feature pair ``x``, ``y``. Omitted pairs are 0.

        Measures are centred, while indicators stay 0 or 1 to keep the result sparse.
        """
        x, y = np.indices((len(self._measures),) * 2, np.int32).reshape(2, -1)
        dense_df = self._spark.createDataFrame(
            pa.table(dict(x=x, y=y, product=self._products[x, y]))
        )
        if self._cells is None:
            return dense_df
        pairs = product(self._categories, repeat=2)
        entries = [(f"place_{a}", f"place_{b}", f"count_{a}") for a, b in pairs]
        for m, c in product(self._measures, self._categories):
            entries += [
                (m, f"place_{c}", f"sum_{m}_{c}"),
                (f"place_{c}", m, f"sum_{m}_{c}"),
            ]
        return dense_df.coalesce(1).union(self._summed(entries, *dense_df.columns))
