"""Array expressions with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each reference in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def binary_search_steps(sorted_array: Column) -> Column:
    """Return the descending powers of two that ``count_below`` uses as step sizes."""
    max_exponent = F.log2(F.greatest(F.size(sorted_array), F.lit(1))).cast("int")
    return F.transform(
        F.sequence(max_exponent, F.lit(0)),
        lambda exponent: F.pow(2, exponent).cast("int"),
    )


def count_below(sorted_array: Column, steps: Column, value: Column) -> Column:
    """Count the elements of a sorted array less than ``value`` using binary search. Return 0 if ``value`` is null."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
