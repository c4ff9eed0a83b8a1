"""Feature standardisation using the mean and population standard deviation.

MLlib's scaler uses the sample standard deviation and zeroes constant features, even on new data.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, from_json, stddev_pop
from pyspark.sql.types import StructType

from tilth.functions.sql import double_array, double_literal, quoted
from tilth.ml.store import read_model_json, write_model_json
from tilth.operators.encoding import Encoding


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler with the centre and scale per feature index and the training row count."""

    encoding: Encoding
    centres: np.ndarray
    scales: np.ndarray
    rows: int

    def __post_init__(self) -> None:
        measure_scales = zip(self.encoding.measures, self.scales)
        if overflow_cols := [
            name for name, scale in measure_scales if not np.isfinite(scale)
        ]:
            raise OverflowError(
                f"the variance of {overflow_cols} is too large for a double"
            )

    def measure(self, name: str) -> str:
        """Return a SQL expression that standardises a measure."""
        (index,) = self.encoding.places[name]
        centre = double_literal(self.centres[index])
        scale = double_literal(self.scales[index])
        return f"(({quoted(name)} - {centre}) / {scale})"

    def levels(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the standardised values of 0 and 1 for each one-hot feature of a column."""
        indices = self.encoding.places[column]
        centres = self.centres[indices]
        scales = self.scales[indices]
        return (0 - centres) / scales, (1 - centres) / scales

    def _measures(self) -> str:
        return f"array({', '.join(map(self.measure, self.encoding.measures))})"

    def array(self) -> Column:
        """Return all standardised features of a complete, encoded row, in encoding order."""
        array_exprs = [self._measures()]
        for column in self.encoding.sizes:
            scaled_zeros, scaled_ones = map(double_array, self.levels(column))
            value_sql = f"if(_at + 1 = {quoted(column)}, {scaled_ones}[_at], _off)"
            array_exprs.append(f"transform({scaled_zeros}, (_off, _at) -> {value_sql})")
        return expr(" || ".join(array_exprs))

    def vector(self) -> Column:
        """Assemble an encoded row into a feature vector for tree models.

        One-hot features are left unscaled, which gives the same splits and keeps the vector sparse.
        """
        encoding = self.encoding
        if not encoding.sizes:
            return array_to_vector(expr(self._measures()))
        measure_indices = ", ".join(map(str, range(len(encoding.measures))))
        one_hot_indices = (
            f"array_compact(array({', '.join(map(encoding.place, encoding.sizes))}))"
        )
        sparse_struct = f"""struct(0 AS type, {encoding.width} AS size,
            array({measure_indices}) || {one_hot_indices} AS indices,
            {self._measures()} || array_repeat(1D, size({one_hot_indices})) AS values)"""
        # Spark SQL has no sparse vector constructor, so round-trip the struct through JSON.
        vector_json = expr(f"to_json(struct({sparse_struct} AS vector))")
        return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics and metadata as JSON and the categories as Parquet."""
        encoding = self.encoding
        stats = {"centres": self.centres.tolist(), "scales": self.scales.tolist()}
        metadata = {
            "measures": encoding.measures,
            "sizes": encoding.sizes,
            "rows": self.rows,
        }
        write_model_json(spark, f"{path}/figures", metadata | stats)
        if encoding.sizes:
            encoding.categories.write.parquet(f"{path}/categories")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by ``save``."""
        saved = read_model_json(spark, f"{path}/figures")
        categories_df = (
            spark.read.parquet(f"{path}/categories") if saved["sizes"] else None
        )
        encoding = Encoding(saved["measures"], saved["sizes"], categories_df)
        return cls(
            encoding,
            np.array(saved["centres"]),
            np.array(saved["scales"]),
            saved["rows"],
        )


def fit_scaler(rows: DataFrame, encoding: Encoding) -> Scaler:
    """Fit a scaler on complete, encoded rows in a single scan.

    Constant features are centred but not scaled. One-hot statistics are derived from category
    frequencies. Only a few aggregates per feature are collected to the driver.
    """
    pairs = [f"{i}, double({quoted(name)})" for i, name in enumerate(encoding.measures)]
    pairs += [*(f"{encoding.place(name)}, 1D" for name in encoding.sizes), "-1, 0D"]
    values_df = rows.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (place, value)"
    )
    # Use min for constant features, as averaging identical values can introduce rounding error.
    centre = expr("if(min(value) < max(value), avg(value), min(value))")
    by_feature = values_df.dropna(subset="place").groupBy("place")
    stats = by_feature.agg(count("*"), centre, stddev_pop("value")).toArrow()

    # The last entry (sentinel index -1) holds the total row count.
    counts, centres, scales = matrix = np.zeros((3, encoding.width + 1))
    matrix[:, stats["place"].to_numpy()] = [
        column.to_numpy() for column in stats.columns[1:]
    ]
    one_hot_slice = slice(len(encoding.measures), None)
    centres[one_hot_slice] = frequencies = counts[one_hot_slice] / max(counts[-1], 1)
    scales[one_hot_slice] = np.sqrt(frequencies * (1 - frequencies))
    return Scaler(
        encoding, centres[:-1], np.where(scales == 0, 1, scales)[:-1], int(counts[-1])
    )
