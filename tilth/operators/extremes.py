"""Find the records and cells with the maximum and minimum finite values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, expr, inline

from tilth.functions.sql import (
    double_literal,
    quoted,
    string_array_literal,
    text_literal,
)
from tilth.operators.aggregates import DIRECTIONS, unpivot_directions
from tilth.operators.cleaning import drop_incomplete, finite_or_null
from tilth.operators.profile import Ranges


def find_extreme_records(
    df: DataFrame, ranges: Ranges, order: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the record with the extreme ``value`` for each ``measure`` and ``direction``.

    The result includes ``order`` and ``extra_columns``. The precomputed ``ranges`` let the scan
    skip rows that match no minimum or maximum. Ties are broken by the lowest ``order``.
    A measure without values yields null columns.
    """
    record = f"struct({', '.join(map(quoted, [order, *extra_columns]))})"
    predicates, structs = [], []
    for measure, (low, high) in ranges.items():
        for direction, bound in [("highest", high), ("lowest", low)]:
            # Parquet filters distinguish 0.0 from -0.0, so use abs() to block pushdown for zero.
            value = f"abs({quoted(measure)})" if bound == 0 else quoted(measure)
            predicate = f"{value} = {double_literal(bound)}"
            predicates.append(predicate)
            structs.append(
                f"struct({text_literal(measure)} AS measure, '{direction}' AS direction, "
                f"{double_literal(bound)} AS value, min({record}) FILTER (WHERE {predicate}) AS _row)"
            )
    extremes_df = df.where(" OR ".join(predicates)).selectExpr(
        f"array({', '.join(structs)}) AS _found"
    )
    return extremes_df.select(inline("_found")).select(
        "measure", "direction", "value", "_row.*"
    )


def find_extreme_cells(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    order: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the most extreme cell across all ``measures`` for each group and ``direction``.

    Ties are broken by the lowest ``order``, then by the first measure. Each row is reduced to one
    candidate per direction, which avoids unpivoting the input.
    """
    clean_df = finite_or_null(drop_incomplete(df, by), measures)
    packed_df = clean_df.selectExpr(
        *by, order, *extra_columns, f"array({', '.join(map(quoted, measures))}) _all"
    )
    row_extremes = packed_df.withColumns(
        {"highest": array_max("_all"), "lowest": array_min("_all")}
    )
    agg_exprs = []
    for direction, sign in DIRECTIONS.items():
        measure = f"{string_array_literal(measures)}[array_position(_all, {direction}) - 1] AS measure"
        fields = ", ".join(
            [
                f"{sign} * {direction} AS _rank",
                order,
                f"{direction} AS value",
                measure,
                *extra_columns,
            ]
        )
        agg_exprs.append(
            expr(f"min(nvl2({direction}, struct({fields}), NULL)) AS {direction}")
        )
    group_extremes = (
        row_extremes.groupBy(*by).agg(*agg_exprs).where("highest IS NOT NULL")
    )
    return unpivot_directions(group_extremes, by)
