"""Pairwise Pearson correlations between features, for any number of categories."""

from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilth.functions.sql import double_array
from tilth.operators.encoding import Encoding
from tilth.operators.lookups import Lookup
from tilth.operators.moments import Moments
from tilth.operators.profile import Ranges

# Target number of matrix entries per task, used to choose the partition count.
ENTRIES_PER_TASK = 2_000_000


def _build_marginal_stats(
    spark: SparkSession, moments: Moments, encoding: Encoding
) -> DataFrame:
    """Summarise feature ``x`` of column ``own`` over the ``records`` where ``other`` is present.

    Each row has a ``total`` (0 for a centred measure) and a centred sum of ``squares``.
    """
    num_cols = len(encoding.places)
    measure_stats = [
        (x, x, other, moments.records[x, other], 0.0, moments.squares[x, other])
        for x, other in product(range(len(encoding.measures)), range(num_cols))
    ]
    col_names = ["x", "own", "other", "records", "total", "squares"]
    marginals_df = spark.createDataFrame(
        pa.table(list(zip(*measure_stats)), col_names)
    ).coalesce(1)
    if encoding.sizes:
        col_index = " + ".join(
            f"int(x >= {indices.stop})" for indices in encoding.places.values()
        )
        row_count = f"{double_array(moments.records.ravel())}[({col_index}) * {num_cols} + other]"
        exprs = [
            col_index,
            "other",
            row_count,
            "count",
            f"count * (1 - try_divide(count, {row_count}))",
        ]
        marginals_df = marginals_df.union(
            moments.indicator_counts().selectExpr("x", *exprs)
        )
    return marginals_df.join(encoding.features(spark).toDF("x", "x_column"), "x")


def compute_correlations(
    df: DataFrame, encoding: Encoding, square: bool = True, bounds: Ranges | None = None
) -> DataFrame:
    """Return ``records`` and Pearson ``r`` (null if undefined) per ``x_column`` and ``y_column``.

    ``df`` must be encoded. If ``square`` is true, return the full matrix including the diagonal.
    Otherwise return each pair of distinct features once, in encoding order. Pass precomputed
    ``bounds`` for all measures to avoid a scan.
    """
    moments = Moments(df, encoding, bounds)
    marginals_df = _build_marginal_stats(df.sparkSession, moments, encoding)
    y_cols = ["y", "other", "own", "records", "y_total", "y_squares", "y_column"]
    y_lookup = Lookup(marginals_df.toDF(*y_cols), ["y", "own", "other", "records"])
    marginals_df = y_lookup.table.toDF(*marginals_df.columns)

    start_sql, stop_sql = (
        f"array({', '.join(map(str, offsets))})[other]"
        for offsets in zip(
            *((indices.start, indices.stop) for indices in encoding.places.values())
        )
    )
    repartitioned_df = marginals_df.repartition(
        encoding.width**2 // ENTRIES_PER_TASK + 1, "x"
    )
    pairs_df = repartitioned_df.where(f"{start_sql} < {stop_sql}").selectExpr(
        "*", f"explode(sequence({start_sql}, {stop_sql} - 1)) AS y"
    )
    pairs_df = y_lookup.attach(pairs_df if square else pairs_df.where("x < y"))
    pairs_df = Lookup(moments.products(), ["x", "y"]).attach(pairs_df, "left")

    raw_r = "(nvl(product, 0) - total * y_total / records) / sqrt(squares) / sqrt(y_squares)"
    r = f"if(squares > 0 AND y_squares > 0, greatest(-1D, least(1D, {raw_r})), NULL) AS r"
    return pairs_df.selectExpr("x_column", "y_column", "bigint(records) AS records", r)
