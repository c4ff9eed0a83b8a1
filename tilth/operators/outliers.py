"""Outlier removal using the interquartile range (IQR) rule, applied to measures sequentially."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from tilth.functions.sql import double_literal, quoted, text_literal
from tilth.operators.quantiles import QuantileFinder, exact_quantiles

# Distance from each quartile to its Tukey fence, in multiples of the IQR.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fence:
    """Inclusive Tukey fences for a measure. Quartiles and bounds are None for empty input."""

    measure: str
    q1: float | None = None
    q3: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None

    @property
    def below(self) -> str:
        """SQL predicate for low outliers. False, never null, if the value or bound is null."""
        return f"({quoted(self.measure)} < {double_literal(self.lower_bound)}) IS TRUE"

    @property
    def above(self) -> str:
        return f"({quoted(self.measure)} > {double_literal(self.upper_bound)}) IS TRUE"

    @property
    def outside(self) -> str:
        return f"({self.below} OR {self.above})"

    @property
    def inside(self) -> str:
        """SQL predicate for values within the bounds, written to allow predicate pushdown."""
        value = quoted(self.measure)
        low = double_literal(self.lower_bound)
        high = double_literal(self.upper_bound)
        return f"{value} >= {low} AND {value} <= {high}"


def _within_fences_sql(fences: Sequence[Fence]) -> str:
    return " AND ".join(fence.inside for fence in fences) or "true"


def is_within_fences(fences: Sequence[Fence]) -> Column:
    """Return a predicate that is true for rows with a non-null value inside every fence."""
    return expr(_within_fences_sql(fences))


def fit_fences(
    df: DataFrame,
    measures: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    quantiles: QuantileFinder = exact_quantiles,
) -> list[Fence]:
    """Fit fences for each measure in turn, ``multiplier`` IQRs beyond its quartiles.

    Quartiles are computed on the rows within all earlier fences. These filters use literal bounds,
    so the query plan does not grow. ``df`` is scanned repeatedly and should be materialized.
    """
    fences = []
    for measure in measures:
        if quartiles := quantiles(
            df.where(is_within_fences(fences)), measure, [0.25, 0.75]
        ):
            q1, q3 = quartiles
            fences.append(
                Fence(
                    measure,
                    q1,
                    q3,
                    q1 - multiplier * (q3 - q1),
                    q3 + multiplier * (q3 - q1),
                )
            )
        else:
            fences.append(Fence(measure))
    return fences


def remove_outliers(
    df: DataFrame, measures: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Fit fences on ``df`` and return the rows within all of them."""
    return df.where(is_within_fences(fit_fences(df, measures, multiplier)))


def audit_fences(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per fence with its quartiles, bounds, and input, outlier and output counts."""
    structs = []
    for i, fence in enumerate(fences):
        input_filter = _within_fences_sql(fences[:i])
        stat_names = ["q1", "q3", "lower_bound", "upper_bound"]
        columns = [
            f"{i + 1} AS round_no",
            f"{text_literal(fence.measure)} AS measure",
            f"count_if({input_filter}) AS rows_in",
            *(
                f"{double_literal(getattr(fence, name))} AS {name}"
                for name in stat_names
            ),
            f"count_if({input_filter} AND {fence.below}) AS below",
            f"count_if({input_filter} AND {fence.above}) AS above",
            f"count_if({_within_fences_sql(fences[: i + 1])}) AS rows_out",
        ]
        structs.append(f"struct({', '.join(columns)})")
    audit_df = df.selectExpr(f"array({', '.join(structs)}) AS steps")
    return audit_df.select(inline("steps"))


def flag_outliers(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Add each row's outlier count (``outliers``) and first outlying measure (``first_outlier``)."""
    count_sql = " + ".join(f"int({fence.outside})" for fence in fences)
    when_clauses = " ".join(
        f"WHEN {fence.outside} THEN {text_literal(fence.measure)}" for fence in fences
    )
    return df.selectExpr(
        "*", f"{count_sql} AS outliers", f"CASE {when_clauses} END AS first_outlier"
    )
