"""General-purpose column expressions."""

from collections.abc import Callable, Collection
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that `value` is neither NaN nor infinite. Relies on Spark ordering NaN above every other number."""
    return F.abs(value) < float("inf")


def truncated_abs_diff(left: Column, right: Column) -> Column:
    """Return the absolute difference truncated to an int, or null if it is not finite."""
    return F.abs(left - right).try_cast("int")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full bigint range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def null_safe_isin(value: Column, choices: Collection) -> Column:
    """Null-safe `isin`: None in `choices` matches null values, and the result is never null."""
    matches_non_null = value.isin([choice for choice in choices if choice is not None])
    return F.when(value.isNull(), None in choices).otherwise(matches_non_null)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for use in a select so it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter on it, but cannot inline a generator.
    """
    return F.explode(F.array(expr))


def apply_rule(rule: Callable[[Any], str | None], value: Column) -> Column:
    """Label `value` with a user-supplied Python function. Null values return null without calling `rule`.

    Runs as an Arrow UDF that calls `rule` once per distinct value in each batch.
    """

    def label_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        labels = pa.array(
            [rule(entry) for entry in encoded.dictionary.to_pylist()], pa.string()
        )
        return labels.take(encoded.indices)

    return F.arrow_udf(label_batch, "string")(value)
