"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tilth.records import (
    CLIMATE_LAYOUT,
    FARM_LAYOUT,
    MESSAGE_FIELDS,
    SENSOR_FIELDS,
    SOIL_LAYOUT,
    SOIL_MEASURES,
    to_ddl,
)
from tilth.sources.delimited import ARCHIVED_LINE_FIELDS

# ``seq`` is unique and gives the input order of a stored row. It is not part of the record.
_SEQ_FIELD = {"seq": "bigint"}

TABLE_FIELDS = {
    "farm_records": {**_SEQ_FIELD, **FARM_LAYOUT.fields},
    "soil_samples": {**_SEQ_FIELD, **SOIL_LAYOUT.fields},
    "plot_samples": {
        **_SEQ_FIELD,
        **{name: SOIL_LAYOUT.fields[name] for name in SOIL_MEASURES},
    },
    "soil_file_lines": {**_SEQ_FIELD, **ARCHIVED_LINE_FIELDS},
    "climate_history": {"id": "string", **CLIMATE_LAYOUT.fields},
    "sensor_readings": {**_SEQ_FIELD, **SENSOR_FIELDS},
    "soil_messages": MESSAGE_FIELDS,
    "farm_messages": MESSAGE_FIELDS,
    "climate_messages": MESSAGE_FIELDS,
    "sensor_messages": MESSAGE_FIELDS,
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_with_table_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data with the schema of ``table``, avoiding a footer scan to infer it."""
    return spark.read.schema(to_ddl(TABLE_FIELDS[table])).parquet(path)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from the data directory."""
    return read_with_table_schema(spark, get_table_path(data_dir, table), table)
