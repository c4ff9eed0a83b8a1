"""Deduplication and outlier removal for soil samples from laboratory files or stored tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, desc

from tilth.operators.cleaning import (
    drop_incomplete,
    deduplicate_keep_first,
    normalise_decimal_commas,
)
from tilth.operators.histograms import build_equal_width_bins, histograms
from tilth.operators.numbering import number_rows
from tilth.operators.outliers import Fence, audit_fences, fit_fences, is_within_fences
from tilth.operators.parsing import parse_file_fields, split_file_lines
from tilth.operators.profile import describe, summarize, table_info, value_ranges
from tilth.operators.quantiles import QuantileFinder, exact_quantiles
from tilth.operators.sketches import estimated_quantiles
from tilth.records import SOIL_LAYOUT, SOIL_MEASURES
from tilth.sources.datasets import read_with_table_schema
from tilth.sources.delimited import read_lines, write_export
from tilth.sources.reports import (
    SectionWriter,
    make_table_writer,
    publish_report,
    replace_exports,
)
from tilth.workspace import batch_job, materialize

SOIL_HISTOGRAM_BINS = 30
_FIELD_COUNT_CONDITION = f"size(fields) <= {len(SOIL_LAYOUT.fields)}"


@dataclass(frozen=True)
class PreparedSoil:
    """Deduplicated, complete samples and the fences used to filter outliers."""

    cleaned: DataFrame
    fences: list[Fence]

    @property
    def survivors(self) -> DataFrame:
        return self.cleaned.where(is_within_fences(self.fences))

    def cleaned_info(self) -> DataFrame:
        """Return the type and completeness of each column in the cleaned samples."""
        return table_info(self.cleaned.select(*SOIL_LAYOUT.names))

    def audit(self) -> DataFrame:
        """Return each fence's statistics and the number of samples it removes."""
        return audit_fences(self.cleaned, self.fences)

    def summary(self) -> DataFrame:
        """Return the inliers' count, mean, standard deviation, range and quartiles per measure."""
        return describe(self.survivors, SOIL_MEASURES)

    def histograms(self) -> DataFrame:
        """Count the inlier ``samples`` in equal-width bins for each measure."""
        ranges = value_ranges(summarize(self.survivors, SOIL_MEASURES))
        bins = build_equal_width_bins(ranges, SOIL_HISTOGRAM_BINS)
        return histograms(self.survivors, bins).withColumnRenamed("records", "samples")

    def label_counts(self) -> DataFrame:
        """Count ``cleaned`` rows and inlier ``samples`` per label; ``place`` ranks by the latter."""
        counts_df = self.cleaned.groupBy("label").agg(
            count("*").alias("cleaned"),
            count_if(is_within_fences(self.fences)).alias("samples"),
        )
        return number_rows(counts_df, [desc("samples"), "label"], number="place")

    def exports(self) -> dict[str, SectionWriter]:
        """Return writers that export the cleaned and outlier-free samples as delimited files."""
        return {
            "cleaned": partial(write_export, self.cleaned.select(*SOIL_LAYOUT.names)),
            "outlier_free": partial(
                write_export, self.survivors.select(*SOIL_LAYOUT.names)
            ),
        }


def prepare_soil(
    cleaned_df: DataFrame, quantiles: QuantileFinder = exact_quantiles
) -> PreparedSoil:
    """Fit outlier fences for the seven measures on deduplicated, complete samples."""
    materialized_df = materialize(cleaned_df)
    return PreparedSoil(
        materialized_df, fit_fences(materialized_df, SOIL_MEASURES, quantiles=quantiles)
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate complete samples, keeping the first by ``seq`` with a count of ``copies``."""
    return deduplicate_keep_first(drop_incomplete(samples), "seq")


def prepare_samples(
    samples: DataFrame, quantiles: QuantileFinder = exact_quantiles
) -> PreparedSoil:
    """Clean stored samples and fit their outlier fences."""
    return prepare_soil(deduplicate_samples(samples).drop("copies"), quantiles)


def read_clean_file_samples(spark: SparkSession, files: str) -> DataFrame:
    """Read complete samples from laboratory files, deduplicated across all files."""
    lines_df = split_file_lines(read_lines(spark, files), SOIL_LAYOUT)
    parsed_df = parse_file_fields(
        lines_df.where(_FIELD_COUNT_CONDITION), SOIL_LAYOUT
    ).select(*SOIL_LAYOUT.names)
    return normalise_decimal_commas(drop_incomplete(parsed_df)).distinct()


def import_soil_files(spark: SparkSession, files: str, output: str) -> str:
    """Import laboratory files as typed ``rows``; lines with extra fields go to ``quarantine``."""
    lines_df = split_file_lines(read_lines(spark, files), SOIL_LAYOUT)
    parsed_df = parse_file_fields(
        lines_df.where(_FIELD_COUNT_CONDITION), SOIL_LAYOUT
    ).select("file_name", *SOIL_LAYOUT.names)
    quarantine_df = lines_df.where(f"NOT {_FIELD_COUNT_CONDITION}").select(
        "file_name", "line"
    )
    sections = {
        "rows": parsed_df.write.parquet,
        "quarantine": quarantine_df.write.parquet,
    }
    return publish_report(spark, output, sections)


def clean_soil_files(spark: SparkSession, files: str, output: str) -> str:
    """Export deduplicated, complete samples from laboratory files to ``<output>/cleaned``."""
    writer = partial(write_export, read_clean_file_samples(spark, files))
    return replace_exports(spark, output, {"cleaned": writer})


@batch_job()
def prepare_soil_files(spark: SparkSession, files: str, output: str) -> str:
    """Export laboratory files as ``cleaned`` and ``outlier_free``. A rerun overwrites both."""
    prepared = prepare_soil(read_clean_file_samples(spark, files))
    return replace_exports(spark, output, prepared.exports())


@batch_job()
def remove_soil_outliers(
    spark: SparkSession, samples: str, output: str, estimate: bool = False
) -> str:
    """Publish the outlier-free samples as ``survivors``, with an ``audit`` of each fence.

    With ``estimate``, quartiles are approximated using sketches, which take one scan per measure.
    """
    samples_df = read_with_table_schema(spark, samples, "soil_samples")
    prepared = prepare_samples(
        samples_df, estimated_quantiles if estimate else exact_quantiles
    )
    sections = {
        "survivors": prepared.survivors.write.parquet,
        "audit": make_table_writer(prepared.audit),
    }
    return publish_report(spark, output, sections)
