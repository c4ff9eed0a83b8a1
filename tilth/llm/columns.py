"""Building blocks for array expressions that stay near linear in the length of a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column that an array function's lambda mentions would be computed again for every element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """The fields of a costly struct as columns, computed once however they are filtered later."""
    return inline(F.array(struct))


def indices(count: Column) -> Column:
    """The numbers from 0 up to, but without, ``count``; none if it is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under an associative ``combine``, in log2(size) passes."""

    def widen(totals: Column, step: Column) -> Column:
        distance = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda x, at: when(
                at >= distance, combine(totals[at - distance], x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(indices(ceil(log2(size(array))).cast("int")), array, widen)

    return let(values, scan)


def covered_length(starts: Column, width: int) -> Column:
    """How many places lie in at least one of the windows of ``width`` that begin at ``starts``."""

    def total(ordered: Column) -> Column:
        steps = transform(ordered, lambda start, at: start - get(ordered, at - 1))
        zero = lit(0).cast("bigint")
        return aggregate(
            steps, zero, lambda so_far, step: so_far + least(step, lit(width))
        )

    return let(sort_array(starts), total)


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null reads as the empty text."""
    return coalesce(col(name), lit(""))
