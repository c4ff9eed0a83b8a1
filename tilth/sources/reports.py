"""Reports: folders of named tables, exports and models that are published together."""

import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tilth.sources.folders import HadoopPath, PartitionedFolder, TempFolder
from tilth.workspace import run_in_parallel

SectionWriter = Callable[[str], object]


def make_table_writer(build_fn: Callable[..., DataFrame], *args) -> SectionWriter:
    """Return a section writer that saves ``build_fn(*args)`` as Parquet."""
    return lambda path: build_fn(*args).write.parquet(path)


def publish_report(
    spark: SparkSession, folder: str, sections: Mapping[str, SectionWriter]
) -> str:
    """Write the sections in parallel as a new report version and return its path.

    The new version atomically replaces the previous one once every section is complete.
    """

    def write_sections(version_path: str) -> None:
        tasks = [
            partial(write_fn, f"{version_path}/{name}")
            for name, write_fn in sections.items()
        ]
        run_in_parallel(spark, tasks)

    return PartitionedFolder(spark, folder).add(write_sections)


def replace_exports(
    spark: SparkSession, folder: str, exports: Mapping[str, SectionWriter]
) -> str:
    """Write each export to the fixed path ``<folder>/<name>`` and return the folder.

    All exports are staged before any is replaced. Existing output is archived under
    ``superseded``, since a job never deletes the output of another run.
    """
    staging_dir = TempFolder(spark, folder)
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    try:
        run_in_parallel(
            spark,
            [partial(exports[name], f"{staging_dir.path}/{name}") for name in exports],
        )
        for name in exports:
            if (existing_export := HadoopPath(spark, f"{folder}/{name}")).exists():
                existing_export.move_to(f"{folder}/superseded/{run_id}/{name}")
            HadoopPath(spark, f"{staging_dir.path}/{name}").move_to(f"{folder}/{name}")
    finally:
        staging_dir.discard()
    return folder


def get_latest_report_path(spark: SparkSession, folder: str) -> str:
    """Return the path containing the sections of the latest report version."""
    return PartitionedFolder(spark, folder).current_path()
