"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from tilth.functions.sql import quoted
from tilth.llm.columns import text_or_empty
from tilth.operators.lookups import Lookup


def join_summary(
    df: DataFrame, summary: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to ``df``, whose join key may be skewed.

    Adaptive query execution splits a skewed key across tasks only if both sides are shuffled for
    the join itself, so the aggregate is first rebalanced to discard its existing partitioning.
    """
    return df.join(
        summary.hint("rebalance"), key if isinstance(key, str) else list(key), how
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def unpack_row(df: DataFrame) -> DataFrame:
    """Undo ``pack_row``. Other columns are appended and replace fields with the same name."""
    added_cols = [name for name in df.columns if name != "row"]
    row_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in row_fields), *added_cols
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and dropping null ids.

    Full rows are shuffled only for duplicate ids.
    """
    documents = documents.where(col("doc_id").isNotNull())
    duplicate_ids = Lookup(
        documents.groupBy("doc_id").count().where("count > 1"), ["doc_id"], "count"
    )
    if duplicate_ids.is_empty:
        return documents
    flagged = duplicate_ids.attach(
        documents.select("doc_id", pack_row(documents)), "left"
    )
    max_row = expr("max_by(row, struct(row.text, string(row))) AS row")
    deduplicated = flagged.where("count IS NOT NULL").groupBy("doc_id").agg(max_row)
    return (
        flagged.where("count IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def encode_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and UTF-8 encoded ``text``, deduplicated by id. Null text becomes empty."""
    text = text_or_empty().cast("binary").alias("text")
    return deduplicate_by_id(documents.select(col("doc_id").cast("bigint"), text))
