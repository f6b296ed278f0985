"""Search helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, get, lit, reverse, size, when


def count_leading_matches(
    values: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count matching elements by binary search. All matches must precede all non-matches in the array."""

    def advance(count: Column, stride: Column) -> Column:
        probe = count + stride
        return when(
            (probe <= size(values)) & predicate(get(values, probe - 1)), probe
        ).otherwise(count)

    return aggregate(reverse(powers_of_two_below(size(values) + 1)), lit(0), advance)


def powers_of_two_below(limit: Column) -> Column:
    """Return an array of the powers of two (1, 2, 4, ...) that are less than ``limit``."""
    return F.filter(
        expr(f"array({', '.join(str(1 << power) for power in range(31))})"),
        lambda power: power < limit,
    )
