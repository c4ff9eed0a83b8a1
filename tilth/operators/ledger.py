"""Incremental grouped totals that support retractions without rounding errors.

Adding a mistyped 1e30 to a floating-point total and later subtracting it would lose the original
total. A ledger instead stores fixed-point integer sums per group, measure and order of magnitude.
Integer sums are exact, so a ledger depends only on its current rows, not on its update history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tilth.functions.numbers import finite
from tilth.functions.sql import text_literal
from tilth.operators.cleaning import drop_incomplete

# Each bucket of eight binary exponents shares the unit 2^scale. The unit is smaller than the
# values' least significant bit, but large enough for each scaled value to fit in a 64-bit integer.
_SCALE = "nvl2(value, int(greatest(floor(log2(abs(value)) / 8) * 8 - 54, -1074)), NULL)"


def post(
    ledger: DataFrame | None,
    changes: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return the ledger after applying inserts (``sign`` 1) and retractions (``sign`` -1)."""
    clean_df = drop_incomplete(changes, by).select(
        *by, "sign", *(finite(name).alias(name) for name in measures)
    )
    unpivoted_df = clean_df.unpivot([*by, "sign"], list(measures), "measure", "value")
    entries = unpivoted_df.withColumn("scale", expr(_SCALE)).selectExpr(
        *by,
        "measure",
        "scale",
        "bigint(sign) AS records",
        "CAST(sign * bigint(value / pow(2, scale)) AS decimal(38, 0)) AS units",
    )
    if ledger is not None:
        entries = ledger.unionByName(entries)
    updated_ledger = entries.groupBy(*by, "measure", "scale").agg(
        F.sum("records").alias("records"), F.sum("units").alias("units")
    )
    return updated_ledger.where("records > 0")


def balances(
    ledger: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return each group's ``records`` count and measure totals (0 for a measure without values)."""

    def sum_for_measure(value_sql: str, measure: str):
        return expr(
            f"nvl(sum({value_sql}) FILTER (WHERE measure = {text_literal(measure)}), 0)"
        )

    totals = [
        sum_for_measure("double(units) * pow(2, scale)", name).alias(name)
        for name in measures
    ]
    return ledger.groupBy(*by).agg(
        sum_for_measure("records", measures[0]).alias("records"), *totals
    )
