"""Lenient number parsing: invalid input becomes null regardless of the session's ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    format_string,
    lit,
    nanvl,
    replace,
    substring_index,
    when,
)

from tilth.functions.sql import quoted

# Spark's casts alone would also accept "1.5d", "0x1p3" and "Infinity" as numbers.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++(?:[.,]\d*+)?|[.,]\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_OPTIONAL_FRACTION_PATTERN = r"\A\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_FRACTION_ONLY_PATTERN = r"\A\s*+[+-]?\.\d++\s*+\z"


def finite(number: Column | str) -> Column:
    """Return the number as a double, or null if it is NaN or infinite."""
    if isinstance(number, str):
        column = f"double({quoted(number)})"
        return expr(f"if(abs({column}) < double('inf'), {column}, NULL)")
    # Modulo infinity leaves finite values unchanged and turns the rest into NaN.
    # Unlike a conditional, it references the operand once, so an expensive parse is not repeated.
    return nanvl(number % math.inf, lit(None))


def normalise_decimal_separator(text: Column | str) -> Column:
    """Replace every comma with a dot."""
    return replace(text, lit(","), lit("."))


def to_double(text: Column) -> Column:
    """Parse a finite double, allowing a decimal point or comma, padding and an exponent."""
    return finite(
        when(
            text.rlike(_DECIMAL_PATTERN),
            normalise_decimal_separator(text).try_cast("double"),
        )
    )


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing padding. Fractions are truncated, so ``12.7`` gives 12."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(_OPTIONAL_FRACTION_PATTERN), integer_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), 0
    )


def to_strict_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing padding and a sign. A fractional part gives null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def round_for_ranking(number: Column | str) -> Column:
    """Round an aggregate to twelve significant digits so that ties are deterministic.

    The last bits of a distributed sum depend on the order of addition. Ranking by this value
    lets equal means tie on every run and every partitioning.
    """
    return format_string("%.11e", number).try_cast("double")
