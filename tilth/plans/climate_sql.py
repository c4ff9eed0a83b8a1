"""DuckDB reference SQL for the queries in ``tilth.plans.climate``."""

from tilth.plans.common_sql import (
    CORRELATION,
    MOMENTS,
    render_per_column,
    unpivot_finite_sql,
)
from tilth.records import LONGITUDE_BANDS, CLIMATE_LAYOUT

_VALUES = f"""
WITH cells AS (SELECT * FROM {unpivot_finite_sql("climate_history", LONGITUDE_BANDS)} WHERE value IS NOT NULL)"""

MONTHLY_MEANS = f"""{_VALUES}
SELECT lat, month, measure AS band, {MOMENTS}
FROM cells WHERE year IS NOT NULL AND lat IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL"""

BAND_CORRELATION = f"""{_VALUES},
pairs AS (
    SELECT x_band, unnest(bands[list_position(bands, x_band) + 1:]) AS y_band
    FROM (SELECT {LONGITUDE_BANDS} AS bands, unnest(bands) AS x_band)),
shared AS (
    SELECT x.measure AS x_band, y.measure AS y_band, x.value AS a, y.value AS b
    FROM cells x JOIN cells y USING (id))
SELECT x_band, y_band, count(a) AS records, {CORRELATION} AS r
FROM pairs LEFT JOIN shared USING (x_band, y_band) GROUP BY ALL"""

YEARLY_EXTREMES = f"""{_VALUES}
SELECT year, direction, value, measure AS band, id, month, lat
FROM (SELECT *, unnest(['highest', 'lowest']) AS direction FROM cells WHERE year IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY year, direction
    ORDER BY if(direction = 'highest', -value, value), id, place) = 1"""

TABLE_AUDIT = f"""
WITH grid AS (
    SELECT year, month, lat, {render_per_column("if(isnan({c}), NULL, {c}) AS {c}", LONGITUDE_BANDS)} FROM climate_history)
SELECT count(*) AS total_rows,
    {render_per_column("count(*) - count({c})", CLIMATE_LAYOUT.names, " + ")} AS missing_cells,
    count(*) - count(year) AS rows_without_year,
    count(*) FILTER ({render_per_column("{c} IS NULL", LONGITUDE_BANDS, " AND ")}) AS rows_without_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM grid)) AS duplicate_rows,
    count(DISTINCT (year, month, lat))
        FILTER (year IS NOT NULL AND month IS NOT NULL AND lat IS NOT NULL) AS grid_months
FROM grid"""
