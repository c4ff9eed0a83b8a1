"""Utilities for storing intermediate results durably and running Spark actions concurrently."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tilth.sources.folders import TempFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_PARALLEL_ACTIONS = 10

_setup_lock = threading.Lock()
_job_cleanup: ContextVar[ExitStack | None] = ContextVar("job_cleanup", default=None)


def _create_process_temp_folder() -> str:
    folder = tempfile.TemporaryDirectory(prefix="tilth-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on a single machine gets a temporary folder until its process ends if the setting is
    absent. A cluster does not, because files on one machine's disk would be lost with that machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_CONF_KEY} to a folder on shared storage"
                )
            sc.setCheckpointDir(configured_dir or _create_process_temp_folder())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder.

    This has the lowest startup overhead and suits aggregates. For full tables, see ``materialize``.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and compute the aggregate ``measure`` in the same pass."""
    observation = Observation()
    checkpointed_df = pin(rows.observe(observation, measure.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store them as a Parquet table in the shared folder.

    Unlike a checkpoint, this allows column pruning in later scans.
    """
    spark = rows.sparkSession
    temp_folder = TempFolder(spark, get_shared_folder(spark))
    if cleanup := _job_cleanup.get():
        cleanup.callback(temp_folder.discard)
    return _write_and_read(rows, temp_folder.path)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Store ``rows`` as a temporary Parquet table in the shared folder and delete it on exit."""
    temp_folder = TempFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        yield _write_and_read(rows, temp_folder.path)
    finally:
        temp_folder.discard()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this block instead of at garbage collection.

    Useful for a sequence of large steps that each materialize their result.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous_value)


@contextmanager
def batch_job() -> Iterator[None]:
    """Delete tables created by ``materialize`` in this block or decorated function on exit."""
    with ExitStack() as cleanup:
        cleanup.callback(_job_cleanup.reset, _job_cleanup.set(cleanup))
        yield


def self_contained(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a query in a ``batch_job`` and checkpoint its result so it survives table cleanup."""

    @wraps(query)
    def wrapper(*args, **kwargs) -> DataFrame:
        with batch_job():
            return pin(query(*args, **kwargs))

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has too few partitions for expensive per-row work.

    Input with enough partitions to use half the cores is unchanged to avoid shuffling large tables.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if 2 * df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)
    )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
