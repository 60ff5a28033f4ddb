"""Helpers that evaluate an expensive expression once and reuse its value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    explode,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(array(value), body)[0]


def prefix_scan(items: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of a non-empty array. `merge` must be associative.

    Appending to an array copies it, so this makes O(log n) passes over the whole array instead.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(merge(acc[i - offset], x)),
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), ceil(log2(size(values))).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(items, scan)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` as a select expression that downstream filters won't recompute.

    Catalyst inlines a projected expression into each filter on it, but not a generator's input.
    """
    return explode(array(value))
