"""Analytical queries over the farm table."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, when

from tilth.ml.yields import encode_farms
from tilth.operators import aggregates, profile
from tilth.operators.cleaning import drop_incomplete, finite_or_null
from tilth.operators.correlation import compute_correlations
from tilth.operators.density import PLOT_TERMS, density_cells, density_curves
from tilth.operators.extremes import find_extreme_records
from tilth.operators.histograms import (
    BIN_QUANTILES,
    automatic_bins,
    build_equal_width_bins,
    histograms,
    joint_counts,
    pair_histograms,
)
from tilth.operators.numbering import number_large_groups, number_rows
from tilth.operators.quantiles import QUARTILES, rank_columns
from tilth.operators.sampling import sample_rows
from tilth.records import (
    FARM_LAYOUT,
    FARM_CATEGORIES,
    FARM_MEASURES,
    YIELD_COLUMN,
    YIELD_AND_INPUTS,
)
from tilth.sources.datasets import read_with_table_schema
from tilth.sources.schemas import FARM_TABLE
from tilth.sources.tables import is_ingested_table, open_table
from tilth.workspace import run_in_parallel, materialize, pin, stored

HISTOGRAM_BINS = 10
PREVIEW_ROWS = 10
SCATTER_POINTS = 2000

# Number of bandwidths by which scatter matrix density curves extend beyond the data range.
TAIL_MARGIN = 3.0

# Farm codes are zero-based 64-bit integers.
FARM_CODE_BOUNDS = (0.0, 2.0**63)

# Metric name for each measure in the extremes table.
METRIC_NAMES = {
    "yield_tons": "yield",
    "fertilizer_used_tons": "fertilizer_used",
    "pesticide_used_kg": "pesticide_used",
    "water_usage_cubic_meters": "water_usage",
    "farm_area_acres": "farm_area",
}


def read_farm_records(spark: SparkSession, table: str) -> DataFrame:
    """Read records with ``seq`` from plain Parquet, or from an ingested table in write order."""
    if not is_ingested_table(spark, table):
        return read_with_table_schema(spark, table, "farm_records")
    df = open_table(spark, table, FARM_TABLE).read()
    numbered_df = number_rows(df, [*FARM_TABLE.version, *FARM_TABLE.key])
    return materialize(numbered_df.selectExpr("row_no AS seq", *FARM_LAYOUT.names))


class FarmAnalysis:
    """Analytical queries over farm records with a ``seq`` column, one method per query."""

    def __init__(self, records: DataFrame):
        self.records = records
        # Until ``share_scans`` populates these, each operator runs its own scan of the records.
        self._joint_counts = self._density_cells = self._coded_bounds = None
        self._ranked = self._ranked_in_season = self._fill_tallies = None

    @cached_property
    def _tallies(self) -> DataFrame:
        return aggregates.to_partial_aggregates(self.records, FARM_MEASURES)

    @cached_property
    def _summary(self) -> DataFrame:
        return profile.summarize(
            self.records, FARM_MEASURES, statistics=profile.WIDE_MOMENTS
        )

    @cached_property
    def _ranges(self) -> profile.Ranges:
        return profile.value_ranges(self._summary)

    def share_scans(self, skip: Collection[str] = ()) -> None:
        """Precompute intermediate results shared by several queries to avoid repeated scans.

        ``skip`` lists the queries that will not be run.
        """
        run_in_parallel(
            self.records.sparkSession, [self._share_tallies, self._share_summary]
        )
        self._coded_bounds = {**self._ranges, "farm_id": FARM_CODE_BOUNDS}
        queries_by_scan = {
            self._share_ranks: {"numeric_summary", "season_histograms"},
            self._share_density_cells: {"histogram_curves", "diagonal_curves"},
            self._share_joint_counts: {"measure_histograms", "pair_distribution"},
        }
        shared_scans = [
            scan
            for scan, queries in queries_by_scan.items()
            if queries.isdisjoint(skip)
        ]
        run_in_parallel(self.records.sparkSession, shared_scans)

    def _share_tallies(self) -> None:
        """Compute grouped totals and column completeness in a single pass."""
        presence_flags = profile.build_presence_flags(
            self.records.drop("seq", *FARM_CATEGORIES)
        )
        partials_df = aggregates.to_partial_aggregates(
            self.records.withColumns(presence_flags), FARM_MEASURES
        )
        merged_df = aggregates.merge_partial_aggregates(
            partials_df, FARM_CATEGORIES, FARM_MEASURES, list(presence_flags)
        )
        self._tallies = pin(merged_df)
        # Categories are grouping keys, so each is present in all of a group's records or in none.
        category_flags = profile.build_presence_flags(
            self.records.select(FARM_CATEGORIES)
        )
        self._fill_tallies = self._tallies.withColumns(
            {name: flag * col("records") for name, flag in category_flags.items()}
        )

    def _share_summary(self) -> None:
        self._summary = pin(self._summary)

    def _share_ranks(self) -> None:
        """Run one quantile search covering both all records and those with a non-null season."""
        aliases = {name: f"{name}_in_season" for name in YIELD_AND_INPUTS}
        df = self.records.withColumns(
            {
                alias: when(isnotnull("season"), col(name))
                for name, alias in aliases.items()
            }
        )
        probabilities = {*QUARTILES.values(), *BIN_QUANTILES}
        self._ranked = rank_columns(
            df, [*FARM_MEASURES, *aliases.values()], probabilities
        )
        self._ranked_in_season = {
            name: self._ranked[alias] for name, alias in aliases.items()
        }

    def _share_density_cells(self) -> None:
        self._density_cells = pin(
            density_cells(self.records, FARM_MEASURES, self._summary)
        )

    def _share_joint_counts(self) -> None:
        bins = build_equal_width_bins(self._ranges, HISTOGRAM_BINS)
        self._joint_counts = pin(joint_counts(self.records, bins))

    def preview(self) -> DataFrame:
        """Return the first records in input order."""
        return profile.first_rows(self.records, ["seq"], PREVIEW_ROWS)

    def column_fill(self) -> DataFrame:
        """Return each column's type and its counts of present and missing values."""
        return profile.table_info(self.records.drop("seq"), self._fill_tallies)

    def gaps_and_repeats(self) -> DataFrame:
        """Return one row with counts of missing values, incomplete records and duplicates."""
        return profile.gaps_and_repeats(self.records.drop("seq"))

    def distinct_counts(self) -> DataFrame:
        """Count the distinct values in each column."""
        return profile.distinct_counts(self.records.drop("seq"))

    def numeric_summary(self) -> DataFrame:
        """Return each measure's count, mean, standard deviation, range and exact quartiles."""
        return profile.with_quartiles(
            self._summary, self.records, FARM_MEASURES, ranked=self._ranked
        )

    def category_shares(self) -> DataFrame:
        """Return the distribution of records by crop, irrigation type, soil type and season."""
        return aggregates.category_shares(self._tallies, FARM_CATEGORIES)

    def category_profile(self) -> DataFrame:
        """Return each category's record count, totals and correlation with yield (``yield_r``)."""
        yield_stats = self._summary.where(col("measure") == YIELD_COLUMN).first()
        stddev = (
            yield_stats.deviation
            if yield_stats.min_value != yield_stats.max_value
            else None
        )
        z_scores_df = self.records.withColumn(
            "z", (col(YIELD_COLUMN) - lit(yield_stats.mean)) / lit(stddev)
        )
        measures = [*FARM_MEASURES, "z"]
        partials_df = aggregates.to_partial_aggregates(z_scores_df, measures)
        totals_df = aggregates.aggregate_by_category(
            partials_df, FARM_CATEGORIES, measures
        )
        count_sql = f"{yield_stats.value_count}D"
        squares_sql = (
            f"({count_sql} - 1) * z_count * (1 - try_divide(z_count, {count_sql}))"
        )
        correlation_sql = f"try_divide(z, sqrt({squares_sql})) AS yield_r"
        output_columns = ["column_name", "category", "records", *FARM_MEASURES]
        return totals_df.fillna(0.0, FARM_MEASURES).selectExpr(
            *output_columns, correlation_sql
        )

    def extremes(self) -> DataFrame:
        """Return the single highest and lowest record for each measure, with its crop type."""
        extremes_df = find_extreme_records(
            self.records, self._ranges, "seq", ["crop_type"]
        )
        labelled_df = extremes_df.replace(METRIC_NAMES, subset="measure")
        metric = concat_ws("_", "direction", "measure").alias("metric")
        return labelled_df.select(metric, "crop_type", "value", "seq")

    def farms_by_crop(self) -> DataFrame:
        """List farm IDs per crop as numbered rows, since one array could exceed task memory."""
        farms_df = self.records.select("crop_type", "seq", "farm_id")
        numbered_df = number_large_groups(farms_df, ["crop_type"], ["seq"], "entry_no")
        return numbered_df.select("crop_type", "entry_no", "farm_id")

    def area_by_crop(self) -> DataFrame:
        """Return the total planted area by crop."""
        totals_df = aggregates.totals_by(
            self._tallies, ["crop_type"], ["farm_area_acres"]
        )
        return totals_df.withColumnRenamed("farm_area_acres", "total_area_acres")

    def irrigation_totals(self) -> DataFrame:
        """Return total yield and inputs by irrigation type."""
        return aggregates.totals_by(
            self._tallies, ["irrigation_type"], YIELD_AND_INPUTS
        )

    def pesticide_use(self) -> DataFrame:
        """Return total and mean pesticide use by crop and season."""
        means_df = aggregates.means_by(
            self._tallies, ["crop_type", "season"], "pesticide_used_kg"
        )
        renames = {"total": "total_pesticide_kg", "mean": "mean_pesticide_kg"}
        return means_df.withColumnsRenamed(renames)

    def fertilizer_use(self) -> DataFrame:
        """Return mean fertilizer use by crop and soil type."""
        group_columns = ["crop_type", "soil_type"]
        means_df = aggregates.means_by(
            self._tallies, group_columns, "fertilizer_used_tons"
        )
        return means_df.drop("total").withColumnRenamed("mean", "mean_fertilizer_tons")

    def pesticide_ranking(self) -> DataFrame:
        """Return the seasons with the highest and lowest mean pesticide use for each crop."""
        return _rank_by_crop(self.pesticide_use(), "season", "mean_pesticide_kg")

    def fertilizer_ranking(self) -> DataFrame:
        """Return the soil types with the highest and lowest mean fertilizer use for each crop."""
        return _rank_by_crop(self.fertilizer_use(), "soil_type", "mean_fertilizer_tons")

    def measure_histograms(self) -> DataFrame:
        """Compute an equal-width histogram over each measure's range."""
        bins = build_equal_width_bins(self._ranges, HISTOGRAM_BINS)
        return histograms(self.records, bins, joint=self._joint_counts)

    def histogram_curves(self) -> DataFrame:
        """Compute density curves, with a ``scaled`` column for overlaying on the histograms."""
        scaled_sql = f"density * value_count * span / {HISTOGRAM_BINS} AS scaled"
        curves_df = density_curves(
            self.records,
            FARM_MEASURES,
            summary=self._summary,
            cells=self._density_cells,
        )
        return curves_df.selectExpr("measure", "point", "x", "density", scaled_sql)

    def season_histograms(self) -> DataFrame:
        """Compute yield and input histograms per season, using bins shared across seasons."""
        seasonal_df = drop_incomplete(self.records, ["season"])
        bins = automatic_bins(seasonal_df, YIELD_AND_INPUTS, self._ranked_in_season)
        return histograms(seasonal_df, bins, by=["season"])

    def season_curves(self) -> DataFrame:
        """Compute density curves of yield and inputs per season."""
        curves_df = density_curves(self.records, YIELD_AND_INPUTS, by=["season"])
        return curves_df.select("measure", "season", "point", "x", "density")

    def pair_distribution(self) -> DataFrame:
        """Compute a 2D histogram for each pair of measures in the scatter matrix."""
        bins = build_equal_width_bins(self._ranges, HISTOGRAM_BINS)
        return pair_histograms(self.records, bins, self._joint_counts)

    def diagonal_curves(self) -> DataFrame:
        """Compute density curves, including their tails, for the scatter matrix diagonal."""
        curves_df = density_curves(
            self.records,
            FARM_MEASURES,
            margin=TAIL_MARGIN,
            terms=PLOT_TERMS,
            summary=self._summary,
            cells=self._density_cells,
        )
        return curves_df.select("measure", "point", "x", "bandwidth", "density")

    def scatter_sample(self) -> DataFrame:
        """Return a sample of complete records small enough to plot in a scatter matrix."""
        complete_df = drop_incomplete(self.records.select("seq", *FARM_MEASURES))
        return sample_rows(complete_df, ["seq"], SCATTER_POINTS)

    def encoded_table(self) -> tuple[DataFrame, DataFrame]:
        """Return the encoded records, and each feature's index (``place``) and ``name``."""
        encoded_df, encoding = encode_farms(
            finite_or_null(self.records, FARM_MEASURES), FARM_MEASURES
        )
        indicators = [encoding.flags(column) for column in FARM_CATEGORIES]
        output_df = encoded_df.select(
            "seq", col("farm_id").alias("farm_code"), *FARM_MEASURES, *indicators
        )
        return output_df, encoding.features(self.records.sparkSession)

    def correlation_matrix(self) -> DataFrame:
        """Compute pairwise correlations of the measures, farm code and category indicators."""
        encoded_df, encoding = encode_farms(
            self.records.drop("seq"), FARM_MEASURES, tallies=self._tallies
        )
        with stored(encoded_df) as stored_df:
            return compute_correlations(stored_df, encoding, bounds=self._coded_bounds)


def _rank_by_crop(means_df: DataFrame, item_column: str, mean_column: str) -> DataFrame:
    candidates_df = means_df.select("crop_type", item_column, mean_column)
    return aggregates.select_highest_and_lowest(
        candidates_df, ["crop_type"], item_column, mean_column
    )
