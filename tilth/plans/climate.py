"""Queries on the stored monthly climate grid."""

from pyspark.sql import DataFrame, SparkSession

from tilth.operators.correlation import compute_correlations
from tilth.operators.encoding import Encoding
from tilth.operators.extremes import find_extreme_cells
from tilth.operators.profile import gaps_and_repeats, summarize
from tilth.operators.trends import seasonal_trends
from tilth.records import LONGITUDE_BANDS, CLIMATE_LAYOUT
from tilth.sources.datasets import load

HISTORY_TABLE = "climate_history"


def climate_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per grid cell and calendar month across all years."""
    valid_df = load(spark, data_dir, HISTORY_TABLE).where(
        "year IS NOT NULL AND month BETWEEN 1 AND 12"
    )
    summary_df = summarize(valid_df, LONGITUDE_BANDS, by=["lat", "month"])
    return summary_df.where("value_count > 0").withColumnRenamed("measure", "band")


def climate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's seasonally adjusted temperature trend per decade."""
    valid_df = load(spark, data_dir, HISTORY_TABLE).where("month BETWEEN 1 AND 12")
    return seasonal_trends(valid_df, LONGITUDE_BANDS, by=["lat"]).selectExpr(
        "lat",
        "measure AS band",
        "months",
        "first_year",
        "last_year",
        "10 * slope trend_per_decade",
    )


def climate_band_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of longitude bands over the rows where both are present."""
    pairs_df = compute_correlations(
        load(spark, data_dir, HISTORY_TABLE), Encoding(LONGITUDE_BANDS), square=False
    )
    return pairs_df.withColumnsRenamed({"x_column": "x_band", "y_column": "y_band"})


def climate_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the location and month of each year's highest and lowest values."""
    extremes_df = find_extreme_cells(
        load(spark, data_dir, HISTORY_TABLE),
        LONGITUDE_BANDS,
        ["year"],
        "id",
        ["month", "lat"],
    )
    return extremes_df.selectExpr(
        "year", "direction", "value", "measure AS band", "id", "month", "lat"
    )


def climate_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty rows, missing values and duplicates left by unfiltered ingestion."""
    extra_aggregates = {
        "rows_without_year": "sum(copies) FILTER (WHERE year IS NULL)",
        "rows_without_values": f"sum(copies) FILTER (WHERE coalesce({', '.join(LONGITUDE_BANDS)}) IS NULL)",
        "grid_months": "count(DISTINCT year, month, lat)",
    }
    audit_df = gaps_and_repeats(
        load(spark, data_dir, HISTORY_TABLE).select(*CLIMATE_LAYOUT.names),
        extra_aggregates,
    )
    return audit_df.select(
        "total_rows",
        "missing_cells",
        "rows_without_year",
        "rows_without_values",
        "duplicate_rows",
        "grid_months",
    )
