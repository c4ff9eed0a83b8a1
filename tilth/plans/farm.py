"""Profiling and exploratory queries over the stored farm table."""

from pyspark.sql import DataFrame, SparkSession

from tilth.jobs.farm_analysis import FarmAnalysis
from tilth.jobs.farm_report import read_headline_figures, write_farm_report
from tilth.operators.sketches import estimate_distinct_counts, estimate_quantiles
from tilth.records import FARM_LAYOUT, FARM_MEASURES
from tilth.sources.datasets import load, get_table_path
from tilth.workspace import make_work_path

RECORDS_TABLE = "farm_records"


def _load_analysis(spark: SparkSession, data_dir: str) -> FarmAnalysis:
    return FarmAnalysis(load(spark, data_dir, RECORDS_TABLE))


def farm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full farm report and return its headline figures."""
    version_path = write_farm_report(
        spark,
        get_table_path(data_dir, RECORDS_TABLE),
        make_work_path(spark, "farm-report"),
    )
    return read_headline_figures(spark, version_path)


def farm_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records in input order."""
    return _load_analysis(spark, data_dir).preview()


def farm_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its counts of present and missing values."""
    return _load_analysis(spark, data_dir).column_fill()


def farm_missing_and_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, incomplete records and duplicate records."""
    return _load_analysis(spark, data_dir).gaps_and_repeats()


def farm_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each column."""
    return _load_analysis(spark, data_dir).distinct_counts()


def farm_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to about 1% without shuffling the values."""
    return estimate_distinct_counts(
        load(spark, data_dir, RECORDS_TABLE).select(*FARM_LAYOUT.names)
    )


def farm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, range and exact quartiles of each measure."""
    return _load_analysis(spark, data_dir).numeric_summary()


def farm_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range and approximate quartiles of each measure in a single scan."""
    return estimate_quantiles(load(spark, data_dir, RECORDS_TABLE), FARM_MEASURES)


def farm_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and rank of each crop, irrigation type, soil type and season."""
    return _load_analysis(spark, data_dir).category_shares()


def farm_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crop of the single highest and lowest record for each measure."""
    return _load_analysis(spark, data_dir).extremes()


def farm_ids_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the farm IDs for each crop in input order, one numbered row per entry."""
    return _load_analysis(spark, data_dir).farms_by_crop()


def area_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total planted area by crop."""
    return _load_analysis(spark, data_dir).area_by_crop()


def totals_by_irrigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yield, fertilizer, pesticide and water totals by irrigation type."""
    return _load_analysis(spark, data_dir).irrigation_totals()


def pesticide_by_crop_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean pesticide use by crop and season."""
    return _load_analysis(spark, data_dir).pesticide_use()


def fertilizer_by_crop_soil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean fertilizer use by crop and soil type."""
    return _load_analysis(spark, data_dir).fertilizer_use()


def fertilizer_soil_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the soil types with the highest and lowest mean fertilizer use for each crop."""
    return _load_analysis(spark, data_dir).fertilizer_ranking()


def pesticide_season_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons with the highest and lowest mean pesticide use for each crop."""
    return _load_analysis(spark, data_dir).pesticide_ranking()


def farm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each measure with ten equal-width bins."""
    return _load_analysis(spark, data_dir).measure_histograms()


def farm_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate (KDE) that overlays each measure's histogram."""
    return _load_analysis(spark, data_dir).histogram_curves()


def season_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-season histograms of yield and inputs, using shared, automatically sized bins."""
    return _load_analysis(spark, data_dir).season_histograms()


def season_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-season density curves of yield and inputs, evaluated on a shared grid."""
    return _load_analysis(spark, data_dir).season_curves()


def farm_pair_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint distribution of each pair of measures on a 10x10 grid."""
    return _load_analysis(spark, data_dir).pair_distribution()


def farm_diagonal_densities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measure's full density curve, accurately enough for plotting."""
    return _load_analysis(spark, data_dir).diagonal_curves()


def farm_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 2,000 complete records for a scatter matrix."""
    return _load_analysis(spark, data_dir).scatter_sample()


def farm_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the encoded table, including one-hot columns."""
    return _load_analysis(spark, data_dir).correlation_matrix()
