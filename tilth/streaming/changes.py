"""Compute a per-batch changelog for a keyed stream using Spark's state store.

The state holds the current row for every key, so a batch only reads state for the keys it touches.
Rows pass through Python as opaque JSON, alongside version columns used for ordering.
"""

import json
import sys
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, struct, to_json, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _merge_latest_writes(
    latest_by_key: dict[str, list], writes_pdf: pd.DataFrame
) -> None:
    for key, *record in zip(*(writes_pdf[name].tolist() for name in writes_pdf)):
        if key not in latest_by_key or record > latest_by_key[key]:
            latest_by_key[key] = record


def _deduplicate_chunks(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest write per key in each chunk to reduce hot-key skew before the shuffle.

    No state is kept between chunks, so a task's memory usage is independent of its input size.
    """
    for chunk in chunks:
        sorted_chunk = chunk.sort_by(
            [(name, "descending") for name in chunk.schema.names[1:]]
        )
        keys = sorted_chunk["key"]
        yield sorted_chunk.take(pc.index_in(keys.unique(), keys))


def _update_group_state(
    _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply a key group's writes to its state and yield the resulting changes."""
    old_state = json.loads(state.get[0]) if state.exists else {}
    new_state = dict(old_state)
    for chunk in chunks:
        _merge_latest_writes(new_state, chunk.drop(columns="group"))
    if changed_keys := [
        key for key, record in new_state.items() if record is not old_state.get(key)
    ]:
        state.update((json.dumps(new_state),))
        changes = [(new_state[key][-1], 1) for key in changed_keys]
        changes += [
            (old_state[key][-1], -1) for key in changed_keys if key in old_state
        ]
        yield pd.DataFrame(changes, columns=["row", "sign"])


def build_changelog(
    stream_df: DataFrame,
    key_columns: Sequence[str],
    version_columns: Sequence[Column],
    output_columns: Sequence[str],
    group_key: Column,
) -> DataFrame:
    """Return ``output_columns`` for newly current rows (``sign`` 1) and retracted rows (-1).

    The current row for a key has the highest ``version_columns``, which must be non-null integers.
    Stale and duplicate rows are ignored. Keys with the same ``group_key`` share a state entry to
    amortize Python call overhead; ``group_key`` must be derived from the key, and each group must
    contain few keys. The result requires the update output mode.
    """
    writes_df = stream_df.select(
        to_json(array(*key_columns)).alias("key"),
        *(column.alias(f"version_{i}") for i, column in enumerate(version_columns)),
        to_json(struct(*output_columns)).alias("row"),
        xxhash64(group_key).alias("group"),
    )
    grouped = writes_df.mapInArrow(_deduplicate_chunks, writes_df.schema).groupBy(
        "group"
    )
    changes_df = grouped.applyInPandasWithState(
        _update_group_state,
        "row string, sign int",
        "rows string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    parsed_row = from_json("row", stream_df.select(*output_columns).schema).alias("row")
    return changes_df.select(parsed_row, "sign").select("row.*", "sign")
