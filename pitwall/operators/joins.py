"""Equi-joins that stay balanced when the join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pitwall.operators.ordering import range_bounds, with_ranges
from pitwall.operators.sizing import fits_broadcast, find_hot_keys
from pitwall.session import get_parallelism

_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")

# Salt buckets are hashed to tasks, so use many small buckets to even out the load.
_SLICES_PER_TASK = 3
_MIN_SLICES = 256


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Return the same result as `df.join(lookup_df, on, how)`, salting any hot keys in `df`.

    If either side is small, Spark picks the join strategy, usually a broadcast. Otherwise a sample identifies
    keys that exceed one task's share of the rows. Each hot key gets salt buckets in proportion to its frequency,
    and only its rows in `lookup_df` are replicated to each bucket. Sampling affects partitioning, never the
    result. If `df` is streaming or expensive to compute, pass a DataFrame with a similar key distribution
    as `keyed_like` to sample instead.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_ROW_PRESERVING_JOINS}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    sample_source = df if keyed_like is None else keyed_like
    skip_salting = (
        sample_source.isStreaming
        or fits_broadcast(lookup_df)
        or fits_broadcast(sample_source)
    )
    hot_keys = {} if skip_salting else find_hot_keys(sample_source, keys)
    if not hot_keys:
        return df.join(lookup_df, keys, how)

    total_buckets = max(
        _SLICES_PER_TASK * get_parallelism(df.sparkSession), _MIN_SLICES
    )
    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<bigint>"),
        F.lit([math.ceil(freq * total_buckets) for freq in hot_keys.values()]),
    )
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    num_buckets = F.coalesce(F.try_element_at(buckets_by_key, key_hash), F.lit(1))
    salted_df = df.withColumn(
        "_salt", F.pmod(_deterministic_salt(df, keys), num_buckets).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_in_order(
    df: DataFrame, lookup_df: DataFrame, on: str, order: str
) -> DataFrame:
    """Inner join `df` and `lookup_df`, sorted ascending by the integer column `order` of `df`, nulls first.

    Sorting after a join would shuffle every row twice, the second time with all columns of `lookup_df`. Instead, `df`
    is range partitioned by `order`, and each partition gets one copy of the lookup rows it references, regardless of
    key skew. A frequent `order` value is spread over several partitions. `df` is read several times, so materialize
    it if it is expensive or nondeterministic.
    """
    bounds = range_bounds(df, order)
    ranged_df = with_ranges(df, order, bounds)
    first = F.col("_first")
    last = F.col("_last")
    assigned_df = ranged_df.withColumn(
        "_range",
        (first + F.pmod(_deterministic_salt(df, [order]), last - first + 1)).cast(
            "int"
        ),
    )
    key_ranges = ranged_df.select(
        on, F.explode(F.sequence(first, last)).alias("_range")
    ).distinct()
    sides = assigned_df.drop("_first", "_last"), lookup_df.join(key_ranges, on)
    left, right = (side.repartitionById(len(bounds) + 1, "_range") for side in sides)
    return left.join(right, [on, "_range"]).drop("_range").sortWithinPartitions(order)


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop unmatched rows with a semi-join ahead of an inner join, but only if `keys_df` can be broadcast."""
    return (
        df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def _deterministic_salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies within a key but, unlike a random salt, is stable across task retries.

    The first non-key integer column distinguishes rows cheaply, and the input partition ID separates exact duplicates.
    """
    int_cols = [
        field.name
        for field in df.drop(*keys).schema
        if isinstance(field.dataType, IntegralType)
    ]
    return (
        F.hash(int_cols[0] if int_cols else F.lit(0)).cast("bigint")
        + F.spark_partition_id()
    )
