"""Array column expressions whose cost is near-linear in document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    return F.aggregate(exponents, values, scan_step)
