"""Running folds over the elements of an array column.

`aggregate` copies the array it builds at every element, and an expression used inside a
lambda is evaluated anew at every call. Working in blocks and binding values first keeps
the time for long arrays close to linear.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def blocks(items: Column) -> Column:
    """The array cut into arrays of ``BLOCK`` elements; ``items`` must be bound."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda start: F.slice(items, start, F.lit(BLOCK)))


def before(values: Column, combine: Callable[[Column, Column], Column], zero: int) -> Column:
    """For every element of an integer array, the fold of all elements before it.

    ``combine`` must be associative, with ``zero`` as its neutral element.
    """

    def scan(items: Column, first: Column) -> Column:
        start = F.struct(first.alias("total"), F.array().cast("array<int>").alias("passed"))
        step = lambda state, item: F.struct(
            combine(state["total"], item).alias("total"), F.concat(state["passed"], F.array(state["total"])).alias("passed")
        )
        return F.aggregate(items, start, step, lambda state: state["passed"])

    def in_blocks(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(zero), lambda total, item: combine(total, item)))
        return F.flatten(F.zip_with(parts, scan(totals, F.lit(zero)), scan))

    return bind(values, lambda items: bind(blocks(items), in_blocks))
