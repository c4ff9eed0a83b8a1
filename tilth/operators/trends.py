"""Seasonally adjusted linear trends across years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_sxx, regr_sxy, try_divide

from tilth.operators.profile import summarize


def seasonal_trends(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Regress monthly means on ``year`` and return the ``slope`` per group and ``measure``.

    Each calendar ``month`` has its own intercept, so the slope pools the months' centred moments.
    It is null unless some month occurs in at least two years. ``months`` is the number of monthly
    means, which span ``first_year`` to ``last_year``.
    """
    means_df = summarize(
        df, measures, [*by, "year", "month"], {"mean": "avg({0})"}
    ).dropna()
    moments_df = means_df.groupBy(*by, "measure", "month").agg(
        count("*").alias("months"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        regr_sxy("mean", "year").alias("products"),
        regr_sxx("mean", "year").alias("squares"),
    )
    return moments_df.groupBy(*by, "measure").agg(
        F.sum("months").alias("months"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        try_divide(F.sum("products"), F.sum("squares")).alias("slope"),
    )
