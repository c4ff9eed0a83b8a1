"""Label encoding for ID columns and one-hot encoding for categorical columns.

Both sort by code point, so "F10" comes before "F2" and the result is deterministic.
Distinct values stay in DataFrames, so there is no limit on column cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tilth.functions.sql import choice, quoted, string_array_literal
from tilth.operators.aggregates import aggregate_by_category
from tilth.operators.lookups import Lookup
from tilth.operators.numbering import number_rows
from tilth.workspace import run_in_parallel


def dense_codes(rows: DataFrame, column: str, code: str) -> DataFrame:
    """Return each distinct non-null value with its zero-based sort index and ``records`` count."""
    counts = (
        rows.dropna(subset=[column]).groupBy(column).agg(count("*").alias("records"))
    )
    return number_rows(counts, [column], code, first=0).select(column, code, "records")


def build_code_lookup(codes: DataFrame, column: str) -> Lookup:
    """Build a lookup for ``apply_codes`` from a DataFrame of (value, code, records)."""
    return Lookup(codes.toDF(column, "_code", "_records"), [column], matches="_records")


def apply_codes(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Replace a column's values with their codes. Unknown values become null."""
    encoded_df = lookup.attach(rows, "left").withColumn(*lookup.key, col("_code"))
    return encoded_df.select(*rows.columns)


def replace_with_codes(rows: DataFrame, column: str) -> DataFrame:
    """Label-encode ``column`` with dense codes computed from ``rows``."""
    return apply_codes(
        rows, build_code_lookup(dense_codes(rows, column, "_code"), column)
    )


@dataclass(frozen=True)
class Encoding:
    """Numeric feature layout: the ``measures``, followed by one-hot indicators.

    Each column's first category is dropped so that its indicators do not sum to a constant.
    Rows store one code per column, which is expanded into indicators only when needed.
    ``sizes`` holds each column's cardinality. ``categories`` lists the categories as
    ``column_name``, ``category``, ``code`` and ``records``.
    """

    measures: Sequence[str]
    sizes: Mapping[str, int] = field(default_factory=dict)
    categories: DataFrame | None = None

    @cached_property
    def places(self) -> dict[str, range]:
        """The range of feature indices for each column."""
        widths = {name: max(size - 1, 0) for name, size in self.sizes.items()}
        index_ranges, start = {}, 0
        for name, width in (dict.fromkeys(self.measures, 1) | widths).items():
            index_ranges[name], start = range(start, start + width), start + width
        return index_ranges

    @property
    def width(self) -> int:
        """The number of features."""
        return sum(map(len, self.places.values()))

    def place(self, column: str, code: str | None = None) -> str:
        """Return SQL for the feature index of an encoded row's active indicator (null if none)."""
        return f"int(nullif({code or quoted(column)}, 0) + {self.places[column].start - 1})"

    @cached_property
    def _lookups(self) -> list[Lookup]:
        def build_lookup(column: str) -> Lookup:
            codes_df = self.categories.where(col("column_name") == column)
            return build_code_lookup(
                codes_df.select("category", "code", "records"), column
            )

        return run_in_parallel(
            self.categories.sparkSession, [partial(build_lookup, c) for c in self.sizes]
        )

    def coded(self, rows: DataFrame) -> DataFrame:
        """Replace the values of every categorical column with their codes."""
        for lookup in self._lookups if self.sizes else ():
            rows = apply_codes(rows, lookup)
        return rows

    def features(self, spark: SparkSession) -> DataFrame:
        """Return each feature's index (``place``) and ``name`` (column_category for indicators)."""
        explode_sql = (
            f"posexplode({string_array_literal(self.measures)}) AS (place, name)"
        )
        measures = spark.range(1, numPartitions=1).selectExpr(explode_sql)
        if not self.sizes:
            return measures
        index_sql = choice(
            "column_name", {name: self.place(name, "code") for name in self.sizes}
        )
        indicators = self.categories.where("code > 0")
        return measures.union(
            indicators.selectExpr(index_sql, "column_name || '_' || category")
        )

    def flags(self, column: str) -> Column:
        """Expand an encoded column into the one-hot array ``<column>_flags``, preserving nulls."""
        code = f"int({quoted(column)})"
        width = len(self.places[column])
        one_hot_sql = (
            f"array_repeat(0, {code}) || array(1) || array_repeat(0, {width} - {code})"
        )
        return expr(f"slice({one_hot_sql}, 2, {width})").alias(f"{column}_flags")


def fit_encoding(
    rows: DataFrame,
    measures: Sequence[str],
    columns: Sequence[str],
    tallies: DataFrame | None = None,
) -> Encoding:
    """Fit an encoding on the distinct non-null values of ``columns`` in a single pass.

    If given, ``tallies`` (the rows pre-aggregated by these columns) is scanned instead of ``rows``.
    """
    key = ["column_name", "category"]
    if tallies is None:
        unpivoted_df = rows.unpivot([], list(columns), *key).dropna()
        counts = unpivoted_df.groupBy(*key).agg(count("*").alias("records"))
    else:
        counts = aggregate_by_category(tallies, columns)
    numbered_df = number_rows(counts, key)
    offsets = dict.fromkeys(columns, 0)
    sizes = dict.fromkeys(columns, 0)
    column_stats = numbered_df.groupBy("column_name").agg(F.min("row_no"), count("*"))
    for name, *stats in column_stats.collect():
        offsets[name], sizes[name] = stats
    code_sql = f"row_no - {choice('column_name', offsets)} AS code"
    return Encoding(measures, sizes, numbered_df.selectExpr(*key, code_sql, "records"))
