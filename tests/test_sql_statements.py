"""Each query against the SQL statement of its result."""

from pathlib import Path

import duckdb
import pytest

from tests.support import assert_same_rows
from tilth.plans import (
    climate,
    climate_sql,
    crops,
    crops_sql,
    farm,
    farm_sql,
    feeds,
    feeds_sql,
    soil,
    soil_sql,
    yields,
    yields_sql,
)
from tilth.sources.datasets import TABLE_FIELDS, get_table_path

STATEMENTS = {
    farm.farm_report: farm_sql.HEADLINE_FIGURES,
    farm.farm_first_rows: farm_sql.FIRST_ROWS,
    farm.farm_table_info: farm_sql.TABLE_INFO,
    farm.farm_missing_and_duplicates: farm_sql.MISSING_AND_DUPLICATES,
    farm.farm_distinct_counts: farm_sql.DISTINCT_COUNTS,
    farm.farm_describe: farm_sql.NUMERIC_SUMMARY,
    farm.farm_category_shares: farm_sql.CATEGORY_SHARES,
    farm.farm_extremes: farm_sql.EXTREMES,
    farm.farm_ids_by_crop: farm_sql.IDS_BY_CROP,
    farm.area_by_crop: farm_sql.AREA_BY_CROP,
    farm.totals_by_irrigation: farm_sql.TOTALS_BY_IRRIGATION,
    farm.pesticide_by_crop_season: farm_sql.PESTICIDE_BY_CROP_SEASON,
    farm.fertilizer_by_crop_soil: farm_sql.FERTILIZER_BY_CROP_SOIL,
    farm.fertilizer_soil_ranking: farm_sql.FERTILIZER_SOIL_RANKING,
    farm.pesticide_season_ranking: farm_sql.PESTICIDE_SEASON_RANKING,
    farm.farm_histograms: farm_sql.HISTOGRAMS,
    farm.season_histograms: farm_sql.SEASON_HISTOGRAMS,
    farm.farm_pair_distribution: farm_sql.PAIR_DISTRIBUTION,
    farm.farm_density_curves: farm_sql.DENSITY_CURVES,
    farm.season_density_curves: farm_sql.SEASON_DENSITY_CURVES,
    farm.farm_correlation_matrix: farm_sql.CORRELATION_MATRIX,
    soil.soil_drop_duplicates: soil_sql.FIRST_COPIES,
    soil.soil_outlier_removal: soil_sql.SURVIVORS,
    soil.soil_outlier_bounds: soil_sql.OUTLIER_BOUNDS,
    soil.soil_clean_describe: soil_sql.SURVIVOR_SUMMARY,
    soil.soil_histograms: soil_sql.SURVIVOR_HISTOGRAMS,
    soil.soil_label_counts: soil_sql.LABEL_COUNTS,
    soil.soil_conditions_by_crop: soil_sql.CONDITIONS_BY_CROP_SQL,
    climate.climate_monthly_means: climate_sql.MONTHLY_MEANS,
    climate.climate_band_correlation: climate_sql.BAND_CORRELATION,
    climate.climate_yearly_extremes: climate_sql.YEARLY_EXTREMES,
    climate.climate_table_audit: climate_sql.TABLE_AUDIT,
    yields.farm_id_codes: yields_sql.ID_CODES_SQL,
    yields.farm_encoded_table: yields_sql.ENCODED_TABLE_SQL,
    yields.yield_baseline_metrics: yields_sql.BASELINE_METRICS_SQL,
    crops.crop_baseline_report: crops_sql.BASELINE_REPORT,
    feeds.feed_offset_gaps: feeds_sql.OFFSET_GAPS,
}


def run_statement(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as database:
        for table in TABLE_FIELDS:
            path = Path(get_table_path(data_dir, table))
            database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(table)
        result = database.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.mark.parametrize("data", ["sample", "odd", "constant", "empty"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_returns_what_its_statement_says(results, folders, query, data):
    assert_same_rows(
        results(query, data), run_statement(STATEMENTS[query], folders[data])
    )
