"""Utilities to start, monitor and stop a job's streaming queries."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilth.sources.folders import HadoopPath
from tilth.workspace import cached

# A sink takes a micro-batch and an idempotency tag that is stable across replays of that batch.
Sink = Callable[[DataFrame, str], object]
Transform = Callable[[DataFrame], DataFrame]

CONSOLE_ROWS = 5
_POLL_SECONDS = 0.2
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class ConsolePreview:
    """Prints the first rows of each batch to stderr, untruncated, after applying ``shape``."""

    shape: Transform | None = None
    rows: int = CONSOLE_ROWS

    def show(self, title: str, batch_df: DataFrame) -> None:
        preview_df = self.shape(batch_df) if self.shape else batch_df
        lines = [title, " | ".join(preview_df.columns)]
        head_rows = preview_df.take(self.rows + 1)
        lines += [" | ".join(map(repr, row)) for row in head_rows[: self.rows]]
        if len(head_rows) > self.rows:
            lines.append(f"(only the first {self.rows} rows of this batch are shown)")
        sys.stderr.write("\n".join(lines) + "\n")


@dataclass(frozen=True)
class StreamOutput:
    """A stream and its sinks. The stream is read once and checkpointed under ``name``.

    Set ``growing_state`` if state grows with the data, to store it in RocksDB instead of the heap.
    """

    name: str
    stream: DataFrame
    sinks: Sequence[Sink]
    mode: str = "append"
    console: ConsolePreview | None = None
    growing_state: bool = False


class _BatchDispatcher:
    """A ``foreachBatch`` handler that sends each batch of one query run to the output's sinks."""

    def __init__(self, output: StreamOutput, resumed: bool):
        self.output = output
        self.may_be_replay = resumed

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        output = self.output
        is_stateful = self.output.mode != "append"
        # The query ID is tied to the checkpoint, so a new checkpoint is not mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Sinks skip batches already written, but state is only updated if the batch is evaluated.
        force_evaluation = is_stateful and self.may_be_replay
        self.may_be_replay = False
        # A console preview reads few rows, so it only justifies caching for stateful queries.
        should_cache = (
            force_evaluation
            or len(output.sinks) > 1
            or (is_stateful and output.console)
        )
        with cached(batch_df) if should_cache else nullcontext():
            if force_evaluation:
                batch_df.count()
            for sink in output.sinks:
                sink(batch_df, f"{query_id}-{batch_id}")
            if output.console:
                output.console.show(f"{output.name}, batch {batch_id}", batch_df)


def with_transform(shape: Transform, sink: Sink) -> Sink:
    """Wrap ``sink`` to apply the ``shape`` transform to each batch before writing."""
    return lambda batch_df, batch_tag: sink(shape(batch_df), batch_tag)


class RunningJob:
    """A group of streaming queries that are all stopped if any one fails."""

    def __init__(self, queries: Iterable[StreamingQuery]):
        """Track queries as they start. If one fails to start, stop those already running."""
        self.queries: list[StreamingQuery] = []
        try:
            for query in queries:
                self.queries.append(query)
        except BaseException:
            self.stop()
            raise

    def wait(self) -> None:
        """Block until all queries terminate. On the first failure, stop the rest and raise it."""
        try:
            pending = self.queries
            while pending:
                pending = [q for q in pending if not q.awaitTermination(_POLL_SECONDS)]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    outputs: Sequence[StreamOutput], checkpoint: str, every: str | None = None
) -> RunningJob:
    """Start or resume a streaming query for each output.

    ``every`` is the trigger interval, such as "10 seconds". If it is omitted, the queries process
    all available data and stop.
    """
    return RunningJob(_start_query(output, checkpoint, every) for output in outputs)


def _start_query(
    output: StreamOutput, checkpoint: str, every: str | None
) -> StreamingQuery:
    spark = output.stream.sparkSession
    checkpoint_path = f"{checkpoint}/{output.name}"
    dispatcher = _BatchDispatcher(
        output, resumed=HadoopPath(spark, checkpoint_path).exists()
    )
    writer = (
        output.stream.writeStream.outputMode(output.mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(dispatcher)
    )
    with _use_rocksdb_state_store(spark) if output.growing_state else nullcontext():
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block. Existing session settings take precedence."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
