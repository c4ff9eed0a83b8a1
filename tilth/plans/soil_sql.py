"""DuckDB SQL equivalents of the queries in ``tilth.plans.soil``."""

from tilth.plans.common_sql import (
    SUMMARY_STATISTICS,
    DISTINCT_SOIL_SAMPLES,
    unpivot_finite_sql,
    histogram_ctes,
    union_per_column,
)
from tilth.records import SOIL_MEASURES

_FENCE_CTES = "".join(
    f"""
fence_{index} AS MATERIALIZED (
    SELECT quantile_cont({measure}::DOUBLE, 0.25) AS q1,
        quantile_cont({measure}::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM left_{index}),
left_{index + 1} AS MATERIALIZED (
    SELECT * FROM left_{index} WHERE {measure}
    BETWEEN (SELECT lower_bound FROM fence_{index}) AND (SELECT upper_bound FROM fence_{index})),"""
    for index, measure in enumerate(SOIL_MEASURES)
)
_PREPARED_CTES = f"""
WITH left_0 AS MATERIALIZED (SELECT * EXCLUDE (copies) FROM {DISTINCT_SOIL_SAMPLES}), {_FENCE_CTES}
survivors AS (SELECT * FROM left_{len(SOIL_MEASURES)}),
cells AS {unpivot_finite_sql("survivors", SOIL_MEASURES)}"""

FIRST_COPIES = f"SELECT * FROM {DISTINCT_SOIL_SAMPLES}"

SURVIVORS = f"{_PREPARED_CTES} SELECT * FROM survivors"

_FENCE_AUDIT = """SELECT {i} + 1 AS round_no, '{c}' AS measure,
        (SELECT count(*) FROM left_{i}) AS rows_in, *,
        (SELECT count(*) FROM left_{i} WHERE {c} < lower_bound) AS below,
        (SELECT count(*) FROM left_{i} WHERE {c} > upper_bound) AS above
    FROM fence_{i}"""
OUTLIER_BOUNDS = f"""{_PREPARED_CTES}
SELECT *, rows_in - below - above AS rows_out FROM {union_per_column(_FENCE_AUDIT, SOIL_MEASURES)}"""

SURVIVOR_SUMMARY = f"""{_PREPARED_CTES}
SELECT measure, {SUMMARY_STATISTICS}
FROM (SELECT unnest({SOIL_MEASURES}) AS measure) LEFT JOIN cells USING (measure) GROUP BY measure"""

SURVIVOR_HISTOGRAMS = f"""{_PREPARED_CTES}, {histogram_ctes("30")}
SELECT * EXCLUDE (records), records AS samples FROM histogram"""

LABEL_COUNTS = f"""{_PREPARED_CTES}
SELECT label, count(*) AS cleaned, count(*) FILTER (seq IN (SELECT seq FROM survivors)) AS samples,
    row_number() OVER (
        ORDER BY count(*) FILTER (seq IN (SELECT seq FROM survivors)) DESC, label) AS place
FROM left_0 GROUP BY label"""

CONDITIONS_BY_CROP_SQL = f"""
WITH samples AS {DISTINCT_SOIL_SAMPLES}
SELECT label, measure, {SUMMARY_STATISTICS} FROM {unpivot_finite_sql("samples", SOIL_MEASURES)} GROUP BY ALL"""
