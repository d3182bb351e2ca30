"""Row-level column expression helpers built on Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(numbers: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def array_cumsum(numbers: Column) -> Column:
    """Return the cumulative sum. Doubling the stride takes log n passes, whereas appending would copy n times."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan_levels(values: Column) -> Column:
        return F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)

    return let(
        numbers, lambda values: F.aggregate(scan_levels(values), values, scan_step)
    )
