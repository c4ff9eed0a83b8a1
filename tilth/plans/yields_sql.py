"""DuckDB SQL equivalents of the queries in ``tilth.plans.yields`` that do not train a model."""

from tilth.plans.common_sql import (
    FARM_CODES,
    USABLE_FARM_RECORDS,
    render_per_column,
    union_per_column,
)
from tilth.records import FARM_CATEGORIES, FARM_MEASURES

ID_CODES_SQL = f"SELECT * FROM {FARM_CODES}"

_CATEGORY_LEVELS_SQL = """(
    SELECT list(DISTINCT {c} ORDER BY {c}) FILTER ({c} IS NOT NULL)
    FROM farm_records)[2:] AS {c}s"""
_ONE_HOT_SQL = (
    "if({c} IS NULL, NULL, [({c} = kept)::INT FOR kept IN {c}s]) AS {c}_flags"
)
ENCODED_TABLE_SQL = f"""
SELECT seq, farm_code, {render_per_column("if(isfinite({c}), {c}, NULL) AS {c}", FARM_MEASURES)},
    {render_per_column(_ONE_HOT_SQL, FARM_CATEGORIES)}
FROM (SELECT *, {render_per_column(_CATEGORY_LEVELS_SQL, FARM_CATEGORIES)} FROM farm_records)
LEFT JOIN {FARM_CODES} USING (farm_id)"""

_MODEL_METRICS_SQL = """SELECT '{c}' AS model, {i} AS place, count(*) AS records,
        avg(pow(yield_tons - {c}, 2)) AS mse, var_pop(yield_tons) AS spread
    FROM predictions"""
BASELINE_METRICS_SQL = f"""
WITH predictions AS (
    SELECT yield_tons, avg(yield_tons) OVER () AS overall_mean,
        avg(yield_tons) OVER crop AS crop_mean,
        coalesce(farm_area_acres * sum(yield_tons) OVER crop
            / nullif(sum(farm_area_acres) OVER crop, 0), 0) AS crop_rate
    FROM {USABLE_FARM_RECORDS} WINDOW crop AS (PARTITION BY crop_type))
SELECT model, records, mse, if(spread > 0, 1 - mse / spread, (round(mse, 12) = 0)::DOUBLE) AS r2,
    row_number() OVER (ORDER BY round(mse, 9), place) = 1 AS is_best
FROM {union_per_column(_MODEL_METRICS_SQL, ["overall_mean", "crop_mean", "crop_rate"])} WHERE records > 0"""
