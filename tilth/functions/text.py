"""Payload decoding, delimited field parsing and row ID generation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    ltrim,
    make_valid_utf8,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Placeholders that laboratory files use for missing values.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None"]

_QUOTED_BODY_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator.isalnum():
        raise ValueError(
            f"a separator is one character, no letter or digit: {separator!r}"
        )
    return "\\" + separator


def decode_text(payload: Column | str) -> Column:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(payload)


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a line on the separator with no quote handling, keeping empty fields."""
    return split(line, _escape_separator(separator))


def split_quoted_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, ignoring separators inside double quotes. See ``unquote``."""
    escaped_sep = _escape_separator(separator)
    pattern = (
        rf'(?s)\G{escaped_sep}( *+(?:"{_QUOTED_BODY_PATTERN}"?)?[^{escaped_sep}]*+)'
    )
    fields = regexp_extract_all(concat(lit(separator), line), lit(pattern), 1)
    return when(line.contains('"'), fields).otherwise(split_fields(line, separator))


def unquote(field: Column) -> Column:
    """Strip a field's leading spaces and enclosing quotes, and unescape doubled quotes inside."""
    field = ltrim(field)
    pattern = rf'(?s)\A"({_QUOTED_BODY_PATTERN})"?(.*)'
    body = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(body, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(field: Column) -> Column:
    """Replace common missing-value placeholders with null."""
    return when(~field.isin(MISSING_TOKENS), field)


def name_based_uuid(*parts: Column | str) -> Column:
    """Build a deterministic version 3 UUID from ``parts``, so a replayed row keeps its ID."""
    digest = md5(concat_ws("/", *parts))
    return regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
