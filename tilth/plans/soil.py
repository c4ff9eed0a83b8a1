"""Queries that clean and explore soil samples and laboratory files."""

from pyspark.sql import DataFrame, SparkSession

from tilth.jobs.soil_preparation import (
    clean_soil_files,
    deduplicate_samples,
    import_soil_files,
    prepare_samples,
    prepare_soil_files,
    remove_soil_outliers,
)
from tilth.operators.profile import describe
from tilth.records import SOIL_LAYOUT, SOIL_MEASURES
from tilth.sources.datasets import load, get_table_path
from tilth.sources.delimited import read_export
from tilth.workspace import pin, self_contained, make_work_path

FILE_LINES_TABLE = "soil_file_lines"
SAMPLES_TABLE = "soil_samples"


def soil_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the laboratory files into typed rows, quarantining lines with too many fields."""
    version_path = import_soil_files(
        spark,
        get_table_path(data_dir, FILE_LINES_TABLE),
        make_work_path(spark, "soil-import"),
    )
    return spark.read.parquet(f"{version_path}/rows")


def soil_file_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete, deduplicated laboratory samples and read them back."""
    version_path = clean_soil_files(
        spark,
        get_table_path(data_dir, FILE_LINES_TABLE),
        make_work_path(spark, "soil-export"),
    )
    return read_export(spark, f"{version_path}/cleaned", SOIL_LAYOUT.fields)


def soil_file_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the laboratory samples after cleaning and outlier removal, and read them back."""
    version_path = prepare_soil_files(
        spark,
        get_table_path(data_dir, FILE_LINES_TABLE),
        make_work_path(spark, "soil-export"),
    )
    return read_export(spark, f"{version_path}/outlier_free", SOIL_LAYOUT.fields)


def soil_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each complete sample, with its occurrence count."""
    return deduplicate_samples(load(spark, data_dir, SAMPLES_TABLE))


def soil_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples that remain after applying the IQR rule to each measure in sequence."""
    output_path = make_work_path(spark, "soil-outliers")
    version_path = remove_soil_outliers(
        spark, get_table_path(data_dir, SAMPLES_TABLE), output_path
    )
    return spark.read.parquet(f"{version_path}/survivors")


def soil_outlier_removal_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers using approximate quartiles; report bounds and row counts per measure."""
    output_path = make_work_path(spark, "soil-outliers")
    version_path = remove_soil_outliers(
        spark, get_table_path(data_dir, SAMPLES_TABLE), output_path, estimate=True
    )
    return spark.read.parquet(f"{version_path}/audit").drop("below", "above")


@self_contained
def soil_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's exact quartiles, IQR bounds and counts of low and high outliers."""
    return prepare_samples(load(spark, data_dir, SAMPLES_TABLE)).audit()


@self_contained
def soil_clean_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's count, mean, stddev, range and quartiles after outlier removal."""
    return prepare_samples(load(spark, data_dir, SAMPLES_TABLE)).summary()


@self_contained
def soil_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each measure with 30 equal-width bins, after outlier removal."""
    return prepare_samples(load(spark, data_dir, SAMPLES_TABLE)).histograms()


@self_contained
def soil_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples per crop label before and after outlier removal."""
    return prepare_samples(load(spark, data_dir, SAMPLES_TABLE)).label_counts()


def soil_conditions_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize soil and weather conditions by crop, with exact quartiles."""
    samples_df = pin(
        deduplicate_samples(load(spark, data_dir, SAMPLES_TABLE)).select(
            *SOIL_LAYOUT.names
        )
    )
    return describe(samples_df, SOIL_MEASURES, by=["label"])
