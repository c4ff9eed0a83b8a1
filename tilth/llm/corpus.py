"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tilth.sources.datasets import get_table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(get_table_path(data_dir, table))
