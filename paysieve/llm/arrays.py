"""Helpers for array column expressions over the words or matches of a long text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluated once; a lambda would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def window_starts(values: Column, width: int) -> Column:
    """Return the start index of each sliding window of ``width`` elements in an array."""
    last_idx = F.size(values) - width
    return F.when(last_idx >= 0, F.sequence(F.lit(0), last_idx)).otherwise(
        F.array().cast("array<int>")
    )


def window_hash(values: Column, start: Column, width: int) -> Column:
    return F.xxhash64(
        values[start], *[values[start + offset] for offset in range(1, width)]
    )


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of ``values`` with ``combine``.

    Uses the Hillis-Steele algorithm, which doubles the stride in each pass, because appending one
    element at a time would be quadratic.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(bound_values: Column) -> Column:
        last_step = F.length(F.bin(F.size(bound_values))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_step), bound_values, scan_step)

    return let(values, scan)
