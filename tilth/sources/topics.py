"""Message logs backed by a Kafka topic or by Parquet files with the same schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth.functions.time import to_utc_ntz
from tilth.records import MESSAGE_FIELDS, to_ddl
from tilth.sources.folders import HadoopPath, PartitionedFolder

KAFKA_SCHEME = "kafka://"

# Cap the batch size when processing a backlog, so that a failure loses little work
# and a batch written to multiple sinks fits in the executors' cache.
MAX_MESSAGES_PER_BATCH = 200_000_000
MAX_FILE_BYTES_PER_BATCH = 128 << 30

# Start at the earliest offset, skip expired messages, and split large partitions across tasks.
KAFKA_READ_OPTIONS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "maxRecordsPerPartition": "100000",
    "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
}


def stream_parquet(
    spark: SparkSession, path: str, fields: Mapping[str, str], **options: str
) -> DataFrame:
    """Stream a Parquet file, or a folder as files arrive."""
    if HadoopPath(spark, path).is_file():
        # The file source requires a folder or a glob, so convert the file name to a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(to_ddl(fields))
    if "maxFilesPerTrigger" not in options:
        reader = reader.option("maxBytesPerTrigger", MAX_FILE_BYTES_PER_BATCH)
    return reader.options(**options).parquet(path)


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message schema, with the broker timestamp in UTC."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        "topic",
        to_utc_ntz("timestamp").alias("broker_time"),
        "value",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return {**KAFKA_READ_OPTIONS, **connection_options, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").load(**self.read_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").load(**self.read_options())
        )

    def send(self, messages_df: DataFrame, tag: str) -> None:
        """Send unkeyed messages at least once. A batch is resent if the job fails mid-write."""
        messages_df.select("value").write.format("kafka").save(**self.write_options())


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed log. ``options``, such as ``maxFilesPerTrigger``, configure the file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as they arrive, skipping expired files like expired Kafka messages."""
        options = {"ignoreMissingFiles": "true", **self.options}
        return stream_parquet(spark, self.path, MESSAGE_FIELDS, **options)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(MESSAGE_FIELDS)).parquet(self.path)

    def send(self, messages_df: DataFrame, tag: str) -> None:
        """Write messages to the folder as text, one per line, exactly once."""
        PartitionedFolder(messages_df.sparkSession, self.path).add(
            messages_df.select("value").write.text, tag
        )


Topic = KafkaTopic | FolderTopic


def open_topic(location: str) -> Topic:
    """Open ``kafka://host:port/name`` or a file-backed log. Both accept ``?option=value``."""
    url = urlsplit(location)
    options = dict(parse_qsl(url.query))
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(url.netloc, url.path.strip("/"), options)
    return FolderTopic(location.partition("?")[0] if options else location, options)
