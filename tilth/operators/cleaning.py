"""Data cleaning: number normalisation, missing value handling and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr

from tilth.functions.numbers import normalise_decimal_separator, finite, to_double
from tilth.functions.sql import quoted

FLOAT_TYPES = ("double", "float")


def normalise_decimal_commas(df: DataFrame, numeric: Sequence[str] = ()) -> DataFrame:
    """Replace commas with dots in all strings and cast ``numeric`` to double (null if invalid)."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    string_exprs = {
        name: normalise_decimal_separator(quoted(name)) for name in string_cols
    }
    numeric_exprs = {
        name: to_double(col(quoted(name)).cast("string")) for name in numeric
    }
    return df.withColumns({**string_exprs, **numeric_exprs})


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, leaving infinities unchanged."""
    float_cols = [name for name, dtype in df.dtypes if dtype in FLOAT_TYPES]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def finite_or_null(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Cast each measure to double and replace non-finite values with null."""
    return df.withColumns({name: finite(name) for name in measures})


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Build a predicate that none of ``columns`` (default: all) is null, NaN or infinite."""
    dtypes = dict(df.dtypes)
    conditions = []
    for name in dtypes if columns is None else columns:
        conditions.append(f"{quoted(name)} IS NOT NULL")
        if dtypes[name] in FLOAT_TYPES:
            conditions.append(f"abs({quoted(name)}) < double('inf')")
    return expr(" AND ".join(conditions) or "true")


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns`` (default: all)."""
    return df.where(is_complete(df, columns))


def unpivot_finite_values(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot finite values into ``by``, ``measure`` and ``value``, dropping null group keys."""
    cleaned_df = finite_or_null(drop_incomplete(df, by), measures)
    return cleaned_df.unpivot(list(by), list(measures), "measure", "value").where(
        "value IS NOT NULL"
    )


def deduplicate_keep_first(df: DataFrame, order_col: str) -> DataFrame:
    """Keep the first row by ``order_col`` among otherwise identical rows and count ``copies``."""
    key_cols = [quoted(name) for name in df.columns if name != order_col]
    deduped_df = df.groupBy(*key_cols).agg(
        F.min(order_col).alias(order_col), count("*").alias("copies")
    )
    return deduped_df.select(*map(quoted, df.columns), "copies")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, while aggregation
    combines duplicates map-side. A row is new if its earliest and latest batch timestamps match.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    distinct_df = timestamped_df.groupBy(*map(quoted, stream_df.columns)).agg(
        is_new.alias("_is_new")
    )
    return distinct_df.where("_is_new").drop("_is_new")
