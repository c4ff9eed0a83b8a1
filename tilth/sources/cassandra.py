"""Cassandra tables accessed through a Spark Cassandra Connector catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from tilth.functions.time import from_utc_ntz, to_utc_ntz
from tilth.records import to_ddl
from tilth.sources.schemas import TableSpec


class CassandraTable:
    """A Cassandra table named ``catalog.keyspace.table``. The keyspace must already exist.

    Cassandra upserts by primary key, and keys are derived from the log position or the record
    itself, so replaying a batch is idempotent. Rows versioned by broker time use it as their
    write timestamp, which prevents a late message from overwriting a newer one. The timestamp
    cannot also encode the log position, so ties across batches are resolved by Cassandra.

    An existing table may lack some columns, such as the log position. Missing columns are
    skipped on write and read as null.
    """

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec):
        if not spec.key:
            raise ValueError(f"{name} needs a primary key")
        self.spark = spark
        self.name = name
        self.spec = spec
        self._columns = list(spec.fields)
        # Cassandra timestamps are always instants, so timestamp_ntz values are stored as if in UTC.
        self._times = [
            name
            for name, data_type in spec.fields.items()
            if data_type == "timestamp_ntz"
        ]

    def definition(self) -> str:
        """Return the CREATE TABLE statement. The first key column is the partition key."""
        partition_key, *clustering_key = self.spec.key
        columns_ddl = to_ddl(self.spec.fields).replace("timestamp_ntz", "timestamp")
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) "
            f"USING cassandra PARTITIONED BY ({partition_key})"
        )
        if clustering_key:
            clustering_order = ",".join(f"{name}.asc" for name in clustering_key)
            statement += f" TBLPROPERTIES (clustering_key='{clustering_order}')"
        return statement

    def create(self) -> None:
        """Create the table if it does not exist, and restrict writes to its actual columns."""
        self.spark.sql(self.definition())
        self._columns = self.spark.table(self.name).columns

    def prepare(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return the DataFrame and write options to pass to the connector."""
        # Skip sticky columns missing from the input: writing null would erase their stored values.
        unset_cols = set(self.spec.sticky) - set(df.columns)
        write_cols = [
            name
            for name in self.spec.fields
            if name in self._columns and name not in unset_cols
        ]
        df = self.spec.latest(df) if self.spec.version else self.spec.conform(df)
        df = df.withColumns({name: from_utc_ntz(col(name)) for name in self._times})
        if "broker_time" not in self.spec.version:
            return df.select(write_cols), {}
        write_timestamp = coalesce(unix_micros("broker_time"), lit(0))
        return df.select(*write_cols, write_timestamp.alias("write_time")), {
            "writetime": "write_time"
        }

    def write(self, df: DataFrame, tag: str) -> None:
        prepared_df, options = self.prepare(df)
        prepared_df.writeTo(self.name).options(**options).append()

    def read(self) -> DataFrame:
        stored_df = self.spark.table(self.name)
        ntz_cols = {
            name: to_utc_ntz(name) for name in self._times if name in stored_df.columns
        }
        return self.spec.conform(
            stored_df.withColumns(ntz_cols), optional=self.spec.fields
        )
