"""Append to a folder of plain Parquet files created by another program."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tilth.sources.folders import HadoopPath
from tilth.sources.schemas import TableSpec


class PlainParquetTable:
    """An existing append-only table that retains its schema, a subset of the ``spec`` columns.

    Each batch is staged in a hidden folder named after its tag, then its files are moved into the
    table. A replay finds that folder and moves any remaining files, so no rows are duplicated.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        if spec.version:
            raise ValueError(
                f"the plain files in {path} cannot take rows that overwrite others"
            )
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.spec = replace(spec, fields=spec.fields_among(self.read(), path))

    def create(self) -> None:
        """Do nothing, since the table already exists."""

    def write(self, rows: DataFrame, tag: str) -> None:
        """Append ``rows``, unless a write with this tag has already been committed."""
        batch_dir = HadoopPath(self.spark, f"{self.folder.path}/_batches/{tag}")
        if not batch_dir.exists():
            staging_dir = HadoopPath(
                self.spark, f"{self.folder.path}/_batches/draft-{uuid.uuid4().hex}"
            )
            self.spec.conform(rows).write.parquet(staging_dir.path)
            staging_dir.move_to(batch_dir.path)
        for name in batch_dir.names("*.parquet"):
            HadoopPath(self.spark, f"{batch_dir.path}/{name}").move_to(
                f"{self.folder.path}/{name}"
            )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder.path)
