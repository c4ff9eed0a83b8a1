"""Last-write-wins upserts, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tilth.operators.numbering import number_mixed_groups


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the highest-version row per key, with each of ``max_cols`` set to its per-key max."""
    value_cols = [name for name in df.columns if name not in (*key, *version_cols)]
    latest_df = df.groupBy(*key).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_latest"),
        *(F.max(name).alias(name) for name in max_cols),
    )
    return latest_df.select(
        *(
            name if name in (*key, *max_cols) else f"_latest.{name}"
            for name in df.columns
        )
    )


def build_version_history(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Add a per-key version number (``write_no``) and an ``is_current`` flag to every row."""
    numbered_df = number_mixed_groups(df, key, version_cols, "write_no")
    return numbered_df.withColumn("is_current", expr("write_no = group_size")).drop(
        "group_size"
    )
