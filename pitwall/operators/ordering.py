"""Deduplication, sorting and row numbering without shuffling a whole group to one task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.scratch import checkpoint

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

# A task can sort this many rows of a few hundred bytes in memory.
_ROWS_PER_RANGE = 1_000_000
_SAMPLES_PER_RANGE = 200


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the greatest row per key by `order_by` (nulls lowest), plus any aggregates in `agg_exprs`.

    The remaining columns break ties, so the result never depends on row order. Using an aggregate instead
    of a window reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *agg_exprs
    )
    original_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return grouped_df.select(*original_cols, *grouped_df.columns[len(keys) + 1 :])


def range_partition(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Repartition into balanced, ascending ranges. Frequent values are split by source partition ID."""
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .drop("_source")
    )


def sort_evenly(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort globally without sending all rows with the same value to one task, as `orderBy` would."""
    return range_partition(df, *order_by).sortWithinPartitions(*order_by)


def range_bounds(df: DataFrame, order_by: str) -> list[int | None]:
    """Sample ascending bounds (nulls first) of the integer column `order_by` that split `df` into task-sized ranges."""
    row_count = df.count()
    num_ranges = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_RANGE),
    )
    sample_df = df.select(order_by).sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(row_count, 1)), seed=0
    )
    values = sorted(
        (value for (value,) in sample_df.collect()),
        key=lambda value: (value is not None, value),
    )
    return (
        [values[len(values) * index // num_ranges] for index in range(1, num_ranges)]
        if values
        else []
    )


def with_ranges(df: DataFrame, order_by: str, bounds: list[int | None]) -> DataFrame:
    """Add each row's `_first` and `_last` eligible range IDs. They differ when `order_by` equals one of the `bounds`."""
    value = F.col(order_by)
    first = F.col("_first")
    bounds_array = F.lit(bounds).cast("array<bigint>")
    df = df.withColumn(
        "_first", F.when(value.isNull(), 0).otherwise(bounds.count(None))
    )
    # Binary search for the number of bounds below the value.
    for step in (2**bit for bit in reversed(range(len(bounds).bit_length()))):
        df = df.withColumn(
            "_first",
            F.when(
                F.get(bounds_array, first + step - 1) < value, first + step
            ).otherwise(first),
        )
    last_range_by_bound = {bound: index for index, bound in enumerate(bounds, 1)}
    last = F.get(
        F.lit([last_range_by_bound[bound] for bound in bounds]).cast("array<int>"),
        first,
    )
    return df.withColumn(
        "_last",
        F.coalesce(F.when(F.get(bounds_array, first).eqNullSafe(value), last), first),
    )


def number_rows(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort globally and prepend a consecutive, 1-based `row_no`. Only partition row counts are collected."""
    sorted_df = checkpoint(
        sort_evenly(df, *order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    row_offset = F.col("_id").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    row_no = F.lit(list(partition_starts))[partition_id] + row_offset
    return sorted_df.select(row_no.alias("row_no"), *df.columns)
