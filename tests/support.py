"""Helpers for building inputs and comparing results."""

import io
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tilth.records import MESSAGE_FIELDS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
START_TIME = datetime(2024, 3, 10)


def make_arrow_table(fields, rows) -> pa.Table:
    """Build an Arrow table from dictionaries or from tuples in field order."""
    rows = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in fields.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, rows, **fields):
    """Build a DataFrame from tuples, or from scalar values for a single-column schema."""
    rows = [(value,) for value in rows] if len(fields) == 1 else rows
    return spark.createDataFrame(make_arrow_table(fields, rows))


def append_parquet_file(folder, fields, rows) -> str:
    """Write the rows to a new Parquet file in ``folder`` and return the folder path."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(fields, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def make_message(offset, value, partition=0, elapsed_seconds=None) -> dict:
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "topic": "feed",
        "broker_time": START_TIME
        + timedelta(seconds=offset if elapsed_seconds is None else elapsed_seconds),
        "value": value.encode() if isinstance(value, str) else value,
    }


def append_messages(folder, messages) -> str:
    return append_parquet_file(folder, MESSAGE_FIELDS, messages)


def read_stored_table(data_dir, table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def column_values(rows, name) -> list:
    return [row[name] for row in rows]


def _sort_key(row: dict):
    exact = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    rounded = [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]
    return exact, rounded, [value is None for value in row.values()]


def _is_close(actual, expected, absolute) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected, strict=True)
        return all(_is_close(left, right, absolute) for left, right in pairs)
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=absolute
        )
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(
    actual: list[dict], expected: list[dict], absolute: float = 1e-12
) -> None:
    """Assert that rows match within float tolerance, ignoring row order but not column order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(left) == list(right), f"{list(left)} != {list(right)}"
        assert all(
            _is_close(left[name], right[name], absolute) for name in left
        ), f"{left} != {right}"


class QueryResultCache(ThreadPoolExecutor):
    """Thread pool that caches results so each query runs at most once per data folder."""

    def __init__(self, spark, folders):
        super().__init__(max_workers=6)
        self.spark = spark
        self.folders = folders
        self.futures = {}

    def request(self, query, data):
        if (query, data) not in self.futures:
            future = self.submit(
                lambda: collect_rows(query(self.spark, self.folders[data]))
            )
            self.futures[query, data] = future
        return self.futures[query, data]

    def __call__(self, query, data) -> list[dict]:
        return self.request(query, data).result()

    def __exit__(self, *exc_info):
        self.shutdown(cancel_futures=True)
