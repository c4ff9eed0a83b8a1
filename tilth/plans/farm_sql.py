"""DuckDB SQL equivalents of the queries in ``tilth.plans.farm``."""

from tilth.plans.common_sql import (
    CORRELATION,
    SUMMARY_STATISTICS,
    FARM_CODES,
    render_per_column,
    unpivot_finite_sql,
    histogram_ctes,
    union_per_column,
)
from tilth.records import FARM_LAYOUT, FARM_CATEGORIES, FARM_MEASURES, YIELD_AND_INPUTS

_CELLS = unpivot_finite_sql("farm_records", FARM_MEASURES)
_VALUES = f"(SELECT * FROM {_CELLS} WHERE value IS NOT NULL)"
_SEASON_VALUES = f"""(
    SELECT * FROM {unpivot_finite_sql("farm_records", YIELD_AND_INPUTS)}
    WHERE value IS NOT NULL AND season IS NOT NULL)"""
_CATEGORIES = union_per_column(
    "SELECT seq, '{c}' AS column_name, {c} AS category FROM farm_records WHERE {c} IS NOT NULL",
    FARM_CATEGORIES,
)
_WITHOUT_NAN = f"""WITH records AS (
    SELECT * EXCLUDE (seq) REPLACE ({render_per_column("if(isnan({c}), NULL, {c}) AS {c}", FARM_MEASURES)})
    FROM farm_records)"""

FIRST_ROWS = """
SELECT (row_number() OVER (ORDER BY seq))::INT AS row_no, *
FROM farm_records ORDER BY seq LIMIT 10"""

_COLUMN_INFO = """SELECT '{c}' AS column_name, {i} AS column_no,
        if(typeof(min({c})) = 'DOUBLE', 'double', 'string') AS data_type,
        count(*) AS total_rows, count({c}) AS present, total_rows - present AS missing
    FROM records"""
TABLE_INFO = (
    f"{_WITHOUT_NAN} SELECT * FROM {union_per_column(_COLUMN_INFO, FARM_LAYOUT.names)}"
)

MISSING_AND_DUPLICATES = f"""{_WITHOUT_NAN}
SELECT count(*) AS total_rows, coalesce(sum(missing), 0)::BIGINT AS missing_cells,
    count(*) FILTER (missing > 0) AS incomplete_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM records)) AS duplicate_rows
FROM (SELECT {render_per_column("({c} IS NULL)::INT", FARM_LAYOUT.names, " + ")} AS missing FROM records)"""

_DISTINCT_COUNT = (
    "SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM records"
)
DISTINCT_COUNTS = f"{_WITHOUT_NAN} SELECT * FROM {union_per_column(_DISTINCT_COUNT, FARM_LAYOUT.names)}"

NUMERIC_SUMMARY = f"""
SELECT measure, {SUMMARY_STATISTICS}
FROM (SELECT unnest({FARM_MEASURES}) AS measure) LEFT JOIN {_CELLS} USING (measure)
GROUP BY measure"""

CATEGORY_SHARES = f"""
SELECT column_name, category, count(*) AS records,
    100 * records / sum(records) OVER (PARTITION BY column_name) AS "percent",
    row_number() OVER (PARTITION BY column_name ORDER BY records DESC, category) AS place
FROM {_CATEGORIES} GROUP BY column_name, category"""

EXTREMES = f"""
WITH metrics AS (
    SELECT measure, unnest(['highest', 'lowest']) AS direction
    FROM (SELECT unnest({FARM_MEASURES}) AS measure))
SELECT direction || '_' || regexp_replace(measure, '_(acres|tons|kg|cubic_meters)$', '') AS metric,
    crop_type, value, seq
FROM metrics LEFT JOIN {_VALUES} USING (measure)
QUALIFY row_number() OVER (
    PARTITION BY measure, direction ORDER BY if(direction = 'highest', -value, value), seq) = 1"""

IDS_BY_CROP = """
SELECT crop_type, row_number() OVER (PARTITION BY crop_type ORDER BY seq) AS entry_no, farm_id
FROM farm_records WHERE crop_type IS NOT NULL"""

AREA_BY_CROP = """
SELECT crop_type, count(*) AS records,
    coalesce(sum(farm_area_acres) FILTER (isfinite(farm_area_acres)), 0) AS total_area_acres
FROM farm_records WHERE crop_type IS NOT NULL GROUP BY crop_type"""

TOTALS_BY_IRRIGATION = f"""
SELECT irrigation_type, count(*) AS records,
    {render_per_column("coalesce(sum({c}) FILTER (isfinite({c})), 0) AS {c}", YIELD_AND_INPUTS)}
FROM farm_records WHERE irrigation_type IS NOT NULL GROUP BY irrigation_type"""

PESTICIDE_BY_CROP_SEASON = f"""
SELECT crop_type, season, count(value) AS value_count,
    coalesce(sum(value), 0) AS total_pesticide_kg, avg(value) AS mean_pesticide_kg
FROM {unpivot_finite_sql("farm_records", ["pesticide_used_kg"])}
WHERE crop_type IS NOT NULL AND season IS NOT NULL GROUP BY ALL"""

FERTILIZER_BY_CROP_SOIL = f"""
SELECT crop_type, soil_type, count(value) AS value_count, avg(value) AS mean_fertilizer_tons
FROM {unpivot_finite_sql("farm_records", ["fertilizer_used_tons"])}
WHERE crop_type IS NOT NULL AND soil_type IS NOT NULL GROUP BY ALL"""


def _ranking_sql(means_sql: str, category_col: str, mean_col: str) -> str:
    return f"""
SELECT crop_type, direction, {category_col}, {mean_col}
FROM (SELECT *, unnest(['highest', 'lowest']) AS direction FROM ({means_sql}) WHERE value_count > 0)
QUALIFY row_number() OVER (PARTITION BY crop_type, direction
    ORDER BY if(direction = 'highest', -1, 1) * round({mean_col}, 11), {category_col}) = 1"""


FERTILIZER_SOIL_RANKING = _ranking_sql(
    FERTILIZER_BY_CROP_SOIL, "soil_type", "mean_fertilizer_tons"
)
PESTICIDE_SEASON_RANKING = _ranking_sql(
    PESTICIDE_BY_CROP_SEASON, "season", "mean_pesticide_kg"
)

HISTOGRAMS = f"WITH cells AS {_VALUES}, {histogram_ctes('10')} SELECT * FROM histogram"

_AUTOMATIC_BINS = """if(min(value) = max(value), 1, ceil(greatest(log2(count(*)) + 1, least(
    (max(value) - min(value)) * pow(count(*), 1 / 3)
        / nullif(2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)), 0),
    2 * sqrt(count(*))))))"""
SEASON_HISTOGRAMS = f"""
WITH cells AS {_SEASON_VALUES}, {histogram_ctes(_AUTOMATIC_BINS, ", season")}
SELECT * FROM histogram"""

PAIR_DISTRIBUTION = f"""
WITH cells AS {_VALUES}, {histogram_ctes("10")}
SELECT x.measure AS x_measure, y.measure AS y_measure, x.bin AS x_bin, y.bin AS y_bin,
    count(*) AS records
FROM binned x JOIN binned y ON x.seq = y.seq AND x.place < y.place GROUP BY ALL"""


def _density_sql(values_sql: str, group_by: str) -> str:
    return f"""
WITH cells AS {values_sql},
grids AS (
    SELECT measure, span, point::INT AS point, low + point * span / 199 AS x
    FROM (SELECT measure, min(value) AS low, max(value) - low AS span, unnest(range(200)) AS point
        FROM cells GROUP BY measure)),
curves AS (
    SELECT {group_by}, stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM cells GROUP BY ALL HAVING min(value) < max(value))
SELECT {group_by}, point, x, avg(exp(-pow((x - value) / h, 2) / 2) / h / sqrt(2 * pi())) AS density,
    density * count(*) * span / 10 AS scaled
FROM cells JOIN curves USING ({group_by}) JOIN grids USING (measure) GROUP BY {group_by}, point, x, span"""


DENSITY_CURVES = _density_sql(_VALUES, "measure")
SEASON_DENSITY_CURVES = f"""
SELECT * EXCLUDE (scaled) FROM ({_density_sql(_SEASON_VALUES, "measure, season")})"""

CORRELATION_MATRIX = f"""
WITH categories AS {_CATEGORIES},
indicators AS (
    SELECT column_name, category AS flagged, column_name || '_' || category AS name
    FROM categories GROUP BY column_name, category
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY category) > 1),
cells AS (
    SELECT seq, measure AS name, value FROM {_VALUES}
    UNION ALL SELECT seq, 'farm_id', farm_code FROM farm_records JOIN {FARM_CODES} USING (farm_id)
    UNION ALL SELECT seq, name, (category = flagged)::INT
    FROM categories JOIN indicators USING (column_name)),
names AS (SELECT name FROM indicators UNION ALL SELECT unnest({[*FARM_MEASURES, "farm_id"]})),
pairs AS (SELECT name AS x_column, unnest((SELECT list(name) FROM names)) AS y_column FROM names),
shared AS (
    SELECT x.name AS x_column, y.name AS y_column, x.value AS a, y.value AS b
    FROM cells x JOIN cells y USING (seq))
SELECT x_column, y_column, count(a) AS records, {CORRELATION} AS r
FROM pairs LEFT JOIN shared USING (x_column, y_column) GROUP BY ALL"""

HEADLINE_FIGURES = f"""
SELECT 'records' AS section, column_name AS item, category AS detail, records::DOUBLE AS value
FROM ({CATEGORY_SHARES})
UNION ALL SELECT 'mean', measure, '', mean FROM ({NUMERIC_SUMMARY})
UNION ALL SELECT 'area', crop_type, '', total_area_acres FROM ({AREA_BY_CROP})
UNION ALL SELECT 'irrigation', irrigation_type, unnest({YIELD_AND_INPUTS}),
    unnest([{render_per_column("{c}", YIELD_AND_INPUTS)}]) FROM ({TOTALS_BY_IRRIGATION})
UNION ALL SELECT 'pesticide', crop_type, season, total_pesticide_kg
    FROM ({PESTICIDE_BY_CROP_SEASON})
UNION ALL SELECT if(direction = 'highest', 'most', 'least') || '_fertilizer', * EXCLUDE (direction)
FROM ({FERTILIZER_SOIL_RANKING})
UNION ALL SELECT if(direction = 'highest', 'most', 'least') || '_pesticide', * EXCLUDE (direction)
FROM ({PESTICIDE_SEASON_RANKING})"""
