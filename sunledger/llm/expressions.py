"""Helpers for operators implemented entirely as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_below(sorted_items: Column, bound: Column) -> Column:
    """Count the elements of a sorted array that are less than `bound`, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_items, next_count - 1) < bound, next_count
        ).otherwise(count)

    bits = F.sequence(F.length(F.bin(F.size(sorted_items))) - 1, F.lit(0))
    return F.aggregate(bits, F.lit(0), advance)
