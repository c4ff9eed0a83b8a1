"""Safe quoting of identifiers and literals for SQL expressions.

Operators that repeat an expression for many columns write it as SQL text. Building the same
expression from ``Column`` objects costs several calls into the JVM per node, which adds up to
seconds for a wide table.
"""

import re
from collections.abc import Iterable, Mapping

_PLAIN_TEXT_PATTERN = re.compile(r"[\w .,-]*")


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Build a string literal, hex-encoding text that the SQL parser might interpret."""
    if _PLAIN_TEXT_PATTERN.fullmatch(text):
        return f"'{text}'"
    return f"string(X'{text.encode().hex()}')"


def double_literal(number: float | None) -> str:
    """Build a double literal that preserves the full precision of ``number``."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def number_literal(number: float) -> str:
    """Build a bigint or double literal by type, since a double cannot hold every 64-bit integer."""
    return f"bigint('{number}')" if isinstance(number, int) else double_literal(number)


def string_array_literal(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)"


def double_array(numbers: Iterable[float]) -> str:
    """Build a possibly empty ``array<double>`` constant, passing the values as one SQL token."""
    joined = " ".join(repr(float(number)) for number in numbers)
    return f"CAST(array_remove(split('{joined}', ' '), '') AS array<double>)"


def choice(column: str, branches: Mapping[str, object]) -> str:
    """Build a CASE expression that maps a column's string values to SQL expressions."""
    cases = (
        f"WHEN {text_literal(value)} THEN {sql}" for value, sql in branches.items()
    )
    return f"CASE {quoted(column)} {' '.join(cases)} END"
