"""Parse messages and file lines into typed rows. Every step supports batch and streaming input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    col,
    get,
    inline,
    isnotnull,
    posexplode,
    split,
    struct,
    to_json,
    trim,
)

from tilth.functions.json import (
    json_number,
    parse_with_checksum,
    extract_verified_object,
)
from tilth.functions.numbers import finite, to_double, to_int, to_strict_int
from tilth.functions.text import (
    decode_text,
    name_based_uuid,
    null_if_missing,
    split_fields,
    split_quoted_fields,
    unquote,
)
from tilth.functions.time import TIMESTAMP_FORMAT, parse_timestamp
from tilth.records import LINE_POSITION_FIELDS, SENSOR_MEASURES, RecordLayout

_FEED_PARSERS = {"int": to_int, "double": to_double, "string": lambda text: text}
_FILE_PARSERS = {**_FEED_PARSERS, "int": to_strict_int}

# Spark generates one method per step, and the JVM does not JIT-compile methods above 8,000 bytes.
_COLUMNS_PER_STEP = 10


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns behind a pushdown barrier so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by copying the projected expressions into it,
    which would repeat a parse for every condition. It does not push a filter through ``inline``.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    for start in range(0, len(aliased_columns), _COLUMNS_PER_STEP):
        record = struct(*aliased_columns[start : start + _COLUMNS_PER_STEP])
        df = df.select("*", inline(array(record)))
    return df


def explode_message_lines(messages: DataFrame) -> DataFrame:
    """Explode each ``value`` into ``line_no`` and ``line`` rows, keeping empty lines."""
    lines = split(decode_text("value"), "\n")
    return messages.select("*", posexplode(lines).alias("line_no", "line")).drop(
        "value"
    )


def parse_lines(
    lines: DataFrame, layout: RecordLayout, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse each unquoted ``line`` into typed columns. Missing or malformed fields become null."""
    typed_columns = {
        name: _FEED_PARSERS[dtype](get("_fields", position))
        for position, (name, dtype) in enumerate(layout.fields.items())
        if columns is None or name in columns
    }
    split_df = lines.withColumn("_fields", split_fields("line", layout.separator))
    return with_pushdown_barrier(split_df, typed_columns).drop("_fields")


def parse_messages(
    messages: DataFrame, layout: RecordLayout, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse each message into one typed row per line."""
    return parse_lines(explode_message_lines(messages), layout, columns)


def with_row_id(lines: DataFrame) -> DataFrame:
    """Add a deterministic ``id`` that is unique for duplicate lines and stable across replays."""
    return lines.withColumn("id", name_based_uuid("topic", *LINE_POSITION_FIELDS))


def split_file_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Split the non-blank lines of a delimited file into ``fields``, which may be quoted."""
    non_blank_lines = lines.where(trim("line") != "")
    return with_pushdown_barrier(
        non_blank_lines, {"fields": split_quoted_fields(col("line"), layout.separator)}
    )


def parse_file_fields(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Replace the ``fields`` of file lines with typed columns.

    Unlike feeds, files use quoted fields, explicit missing-value markers and strict integers.
    """
    unquoted_columns = {
        f"_{name}": unquote(get("fields", i)) for i, name in enumerate(layout.names)
    }
    typed_columns = {
        name: _FILE_PARSERS[dtype](null_if_missing(col(f"_{name}")))
        for name, dtype in layout.fields.items()
    }
    return with_pushdown_barrier(
        with_pushdown_barrier(lines, unquoted_columns), typed_columns
    ).drop("fields", *unquoted_columns)


def parse_sensor_messages(messages: DataFrame) -> DataFrame:
    """Parse ``ts`` and readings from each message, flagging valid JSON objects as ``is_object``."""
    json_schema = {"timestamp": "string", **dict.fromkeys(SENSOR_MEASURES, "variant")}
    parsed_df = with_pushdown_barrier(
        messages, {"_parsed": parse_with_checksum(col("value"), json_schema)}
    )
    verified_df = parsed_df.withColumn(
        "_body", extract_verified_object(col("_parsed"), col("value"))
    )
    readings = {name: json_number(col(f"_body.{name}")) for name in SENSOR_MEASURES}
    typed_df = with_pushdown_barrier(
        verified_df, {"ts": parse_timestamp(col("_body.timestamp")), **readings}
    )
    return typed_df.withColumn("is_object", isnotnull("_body")).drop("_parsed", "_body")


def to_sensor_messages(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a JSON ``value``.

    Timestamps have second precision, and measures are rounded to two decimal places.
    """
    rounded_measures = [bround(finite(name), 2).alias(name) for name in SENSOR_MEASURES]
    payload = struct(col("ts").alias("timestamp"), *rounded_measures)
    options = {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT}
    return readings.select(to_json(payload, options).alias("value"))
