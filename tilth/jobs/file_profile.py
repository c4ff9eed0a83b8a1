"""Data profiling for delimited files with an unknown schema."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tilth.operators import profile
from tilth.operators.cleaning import normalise_decimal_commas
from tilth.sources.delimited import read_delimited
from tilth.sources.reports import make_table_writer, publish_report
from tilth.workspace import batch_job, materialize


@batch_job()
def profile_files(
    spark: SparkSession,
    files: str,
    output: str,
    separator: str = ";",
    numeric: Sequence[str] = (),
) -> str:
    """Publish column types, null and duplicate counts, and summary statistics for delimited files.

    Types are inferred. ``numeric`` lists additional columns to parse as numbers even if they
    contain decimal commas or invalid values.
    """
    df = read_delimited(spark, files, separator)
    df = materialize(normalise_decimal_commas(df, numeric) if numeric else df)
    sections = {
        "column_fill": make_table_writer(profile.table_info, df),
        "gaps_and_repeats": make_table_writer(profile.gaps_and_repeats, df),
        "distinct_counts": make_table_writer(profile.distinct_counts, df),
    }
    if measures := [name for name, dtype in df.dtypes if dtype != "string"]:
        sections["numeric_summary"] = make_table_writer(profile.describe, df, measures)
    return publish_report(spark, output, sections)
