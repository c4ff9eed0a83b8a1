"""Typed tables with idempotent micro-batch writes, for use as streaming sinks."""

import math
import re
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import broadcast

from tilth.operators.lookups import fits_broadcast
from tilth.records import to_ddl
from tilth.sources.cassandra import CassandraTable
from tilth.sources.folders import HadoopPath, Part, PartitionedFolder
from tilth.sources.plain import PlainParquetTable
from tilth.sources.schemas import TableSpec

CASSANDRA_SCHEME = "cassandra://"
MERGE_AFTER_PARTS = 200

# Updates up to this fraction of a keyed table's size avoid shuffling or rewriting the base data.
SMALL_UPDATE_SHARE = 0.05

_MERGE_TAG = re.compile(r"merged-(?P<first>\d+)-\d+")
_SCHEMA = "schema"


class AppendTable:
    """A Parquet table with one part per batch, also readable with ``spark.read.parquet(path)``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = PartitionedFolder(spark, path)

    def create(self) -> None:
        """Create an empty table if none exists; otherwise validate the schema and keep all rows."""
        columns = list(self.spec.fields.items())
        latest_part = self.folder.newest()
        if latest_part is None:
            null_exprs = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns]
            self.folder.add(
                self.spark.range(0).selectExpr(*null_exprs).write.parquet, _SCHEMA
            )
        elif (
            actual_columns := self.spark.read.parquet(latest_part.path).dtypes
        ) != columns:
            raise ValueError(
                f"{self.folder.path} holds {actual_columns}, not {columns}"
            )

    def write(self, rows: DataFrame, tag: str) -> None:
        """Append ``rows``, unless a write with this tag has already been committed."""
        self.folder.add(self.spec.conform(rows).write.parquet, tag)

    def read(self) -> DataFrame:
        if self.folder.newest() is None:
            raise FileNotFoundError(f"there is no table in {self.folder.path}")
        return self._reader().parquet(self.folder.all_parts_pattern)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(to_ddl(self.spec.fields))


class KeyedTable(AppendTable):
    """A merge-on-read table that keeps the row with the highest version for each key.

    An upsert writes only its own batch, deduplicated by key, so its cost is independent of table
    size. Reads deduplicate keys across batches. Once enough parts accumulate, they are compacted
    into one and the originals are no longer read.
    """

    def write(self, rows: DataFrame, tag: str) -> None:
        """Upsert ``rows``, unless a write with this tag has already been committed."""
        super().write(self.spec.latest(rows), tag)
        if len(parts := self._current_parts()) >= MERGE_AFTER_PARTS:
            self._merge(parts)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self._current_parts()
        if len(parts) < 2:
            return self._scan(parts) if parts else super().read()
        if self._updates_are_small(parts):
            updates_df = self._scan(parts[:-1])
            base_df = self._scan(parts[-1:])
            join_keys = list(self.spec.key)
            if fits_broadcast(keys_df := updates_df.select(*join_keys)):
                affected_df = base_df.join(
                    broadcast(keys_df), join_keys, "semi"
                ).unionByName(updates_df)
                unchanged_df = base_df.join(broadcast(keys_df), join_keys, "anti")
                return self.spec.latest(affected_df).unionByName(unchanged_df)
        return self.spec.latest(self._scan(parts))

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        return self._reader().parquet(*(part.path for part in parts))

    def _merge(self, parts: Sequence[Part]) -> None:
        """Compact parts into one, excluding the oldest if it is much larger than the rest."""
        # Previously compacted parts have had no new readers since that compaction.
        self.folder.discard_own_parts(keep=parts)
        first_number = parts[-1].number + 1 if self._updates_are_small(parts) else 0
        combined_df = self._scan(
            [part for part in parts if part.number >= first_number]
        )
        super().write(
            self.spec.latest(combined_df), f"merged-{first_number}-{parts[0].number}"
        )

    def _updates_are_small(self, parts: Sequence[Part]) -> bool:
        *update_bytes, base_bytes = (
            HadoopPath(self.spark, part.path).size() for part in parts
        )
        return sum(update_bytes) <= SMALL_UPDATE_SHARE * base_bytes

    def _current_parts(self) -> list[Part]:
        """Return the data parts not superseded by compaction, newest first."""
        active_parts, upper_bound = [], math.inf
        for part in self.folder.parts():
            if part.number < upper_bound and part.tag != _SCHEMA:
                active_parts.append(part)
                if match := _MERGE_TAG.fullmatch(part.tag):
                    upper_bound = int(match["first"])
        return active_parts


Table = AppendTable | PlainParquetTable | CassandraTable


def open_table(spark: SparkSession, location: str, spec: TableSpec) -> Table:
    """Open the table at a folder path or at ``cassandra://catalog.keyspace.table``."""
    if location.startswith(CASSANDRA_SCHEME):
        return CassandraTable(spark, location.removeprefix(CASSANDRA_SCHEME), spec)
    if HadoopPath(spark, location).names("*.parquet"):
        return PlainParquetTable(spark, location, spec)
    return (KeyedTable if spec.version else AppendTable)(spark, location, spec)


def is_ingested_table(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` refers to an ingestion table rather than plain files."""
    return location.startswith(CASSANDRA_SCHEME) or bool(
        PartitionedFolder(spark, location).newest()
    )


def ensure_table(spark: SparkSession, location: str, spec: TableSpec) -> Table:
    """Open a table, creating it if it does not exist."""
    table = open_table(spark, location, spec)
    table.create()
    return table


class Snapshot:
    """A dataset that each write fully replaces. Readers get the latest committed version.

    A long-running writer retains its last ``keep`` versions so that in-flight reads can finish.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 20):
        self.spark = spark
        self.keep = keep
        self.folder = PartitionedFolder(spark, path)

    def exists(self) -> bool:
        return self.folder.newest() is not None

    def write(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Publish ``rows`` and return a DataFrame backed by the written files."""
        path = self.folder.add(rows.write.parquet, tag)
        self.folder.discard_own_parts(keep=islice(self.folder.parts(), self.keep))
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder.current_path())
