"""Strict parsing of JSON payloads.

``from_json`` stops after the first value and ignores trailing content. Each payload is therefore
wrapped in an array whose last element holds the payload's checksum. The checksum is parsed as
the second element only if exactly one complete value precedes it.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    to_json,
    when,
    xxhash64,
)

from tilth.functions.numbers import finite
from tilth.records import to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _checksum(payload: Column) -> Column:
    return xxhash64(payload).cast("string")


def parse_with_checksum(payload: Column, fields: Mapping[str, str]) -> Column:
    """Parse a UTF-8 payload and its checksum into a struct array for ``extract_verified_object``."""
    text = payload.cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), _checksum(payload), lit('"}]'))
    schema = f"array<struct<{to_ddl(fields)}, _seal string>>"
    return from_json(when(is_valid_utf8(text), wrapped), schema, _STRICT_JSON_OPTIONS)


def extract_verified_object(parsed: Column, payload: Column) -> Column:
    """Return the parsed struct if the payload is exactly one JSON object, otherwise null."""
    return when(get(parsed, 1)["_seal"] == _checksum(payload), get(parsed, 0))


def json_number(variant: Column) -> Column:
    """Convert a variant holding a finite JSON number to double; ``"12"`` and ``true`` give null."""
    return finite(to_json(variant).try_cast("double"))
