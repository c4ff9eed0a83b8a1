"""Versioned model storage. Each save publishes a new version, and loading uses the latest."""

import json
from collections.abc import Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tilth.sources.folders import PartitionedFolder


class Savable(Protocol):
    """A model that can be saved to a path that does not exist yet."""

    def save(self, spark: SparkSession, path: str) -> None: ...


def publish_model(spark: SparkSession, model: Savable, model_dir: str) -> str:
    """Save a model as a new version under ``model_dir`` and return that version's path."""
    return PartitionedFolder(spark, model_dir).add(partial(model.save, spark))


def resolve_latest_version(spark: SparkSession, location: str) -> str:
    """Return the latest version's path, or ``location`` itself if it contains no versions."""
    version = PartitionedFolder(spark, location).newest()
    return version.path if version else location


def write_model_json(spark: SparkSession, path: str, params: Mapping) -> None:
    """Write model parameters as single-line JSON to any file system that Spark supports."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(params))).write.text(path)


def read_model_json(spark: SparkSession, path: str) -> dict:
    """Read model parameters written by ``write_model_json``."""
    return json.loads(spark.read.text(path).first().value)
