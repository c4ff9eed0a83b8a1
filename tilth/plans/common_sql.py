"""Shared fragments of the DuckDB reference SQL that defines the expected query results.

The tests use these statements as an independent implementation. Spark never runs them.
"""

from collections.abc import Sequence

from tilth.records import FARM_LAYOUT, FARM_MEASURES, SOIL_LAYOUT, SOIL_MEASURES

MOMENTS = """count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS deviation,
    min(value) AS min_value, max(value) AS max_value"""

SUMMARY_STATISTICS = """count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS deviation,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value"""

# Pearson correlation of columns a and b, or null if either is constant.
CORRELATION = "CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END"


def render_per_column(
    template: str, columns: Sequence[str], separator: str = ", "
) -> str:
    """Render a template with each column's name ``{c}`` and index ``{i}``, and join the results."""
    return separator.join(
        template.format(c=column, i=i) for i, column in enumerate(columns)
    )


def union_per_column(template: str, columns: Sequence[str]) -> str:
    """Render one statement per column and combine them with UNION ALL."""
    return "(" + render_per_column(template, columns, "\n    UNION ALL ") + ")"


def unpivot_finite_sql(table: str, measures: Sequence[str]) -> str:
    """Build SQL to unpivot to ``measure``, its index ``place`` and a finite or null ``value``."""
    projection = (
        "'{c}' AS measure, {i} AS place, if(isfinite({c}), {c}::DOUBLE, NULL) AS value"
    )
    return union_per_column(f"SELECT *, {projection} FROM {table}", measures)


def histogram_ctes(bins: str, by: str = "") -> str:
    """Build the CTEs that derive ``edges``, ``binned`` and ``histogram`` from ``cells``."""
    return f"""
ranges AS (
    SELECT measure, ({bins})::INT AS bins, if(min(value) = max(value), 0.5, 0) AS pad,
        min(value) - pad AS low, max(value) + pad AS high
    FROM cells GROUP BY measure),
edges AS (
    SELECT measure, bin::INT AS bin, low + bin * ((high - low) / bins) AS lower_edge,
        if(bin + 1 = bins, high, low + (bin + 1) * ((high - low) / bins)) AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges)),
binned AS (
    SELECT seq, place, measure{by}, max(bin) AS bin
    FROM cells JOIN edges USING (measure) WHERE lower_edge <= value GROUP BY ALL),
histogram AS (
    SELECT measure{by}, bin, lower_edge, upper_edge, count(seq) AS records
    FROM (SELECT DISTINCT measure{by} FROM cells) JOIN edges USING (measure)
    LEFT JOIN binned USING (measure{by}, bin) GROUP BY ALL)"""


USABLE_FARM_RECORDS = f"""(
    SELECT * FROM farm_records
    WHERE {render_per_column("{c} IS NOT NULL", FARM_LAYOUT.names, " AND ")}
        AND {render_per_column("isfinite({c})", FARM_MEASURES, " AND ")})"""

COMPLETE_SOIL_SAMPLES = f"""(
    SELECT * FROM soil_samples
    WHERE label IS NOT NULL AND {render_per_column("isfinite({c})", SOIL_MEASURES, " AND ")})"""

DISTINCT_SOIL_SAMPLES = f"""(
    SELECT min(seq) AS seq, {render_per_column("{c}", SOIL_LAYOUT.names)}, count(*) AS copies
    FROM {COMPLETE_SOIL_SAMPLES} GROUP BY ALL)"""

FARM_CODES = """(
    SELECT farm_id, row_number() OVER (ORDER BY farm_id) - 1 AS farm_code, count(*) AS records
    FROM farm_records WHERE farm_id IS NOT NULL GROUP BY farm_id)"""
