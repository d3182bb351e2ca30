"""Estimates of input size and key skew. These guide query plans and never change results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitwall.session import get_parallelism

# A hot key must hold more than 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 1000

# The maximum number of partitions or columns that a table is expected to have.
MAX_COLLECT_ROWS = 10_000

_SAMPLE_FRACTION = 0.01

# Tracking this many items per top-k result keeps the frequent-items sketch error below total_rows / (3 * k).
_TRACKED_PER_VALUE = 10

# Spark assigns each file scan task at least this many bytes, regardless of compression ratio.
_MIN_SCAN_BYTES = 4 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is close for files and materialized data but high for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within `spark.sql.autoBroadcastJoinThreshold`, so small that one task may hold it all."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def collect_bounded(
    df: DataFrame, label: str, max_rows: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect `df`, raising if it exceeds `max_rows` (a sign of bad data). `label` describes the rows in the error."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {label}; was a column misplaced in a delivery?"
        )
    return rows


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table by `key` if it is too small to scan on all cores. Large tables aren't shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if estimated_bytes(df) < (parallelism - 1) * _MIN_SCAN_BYTES
        else df
    )


def frequent_values(df: DataFrame, value: Column, k: int) -> DataFrame:
    """Return (value, row_estimate, total_rows) for the `k` most frequent values, in one pass with fixed-size sketches.

    The error of each estimate is less than total_rows / (3 * k).
    """
    sketch = F.expr(f"approx_top_k(value, {k}, {k * _TRACKED_PER_VALUE})")
    values_df = df.select(value.alias("value")).coalesce(
        get_parallelism(df.sparkSession)
    )
    summary_df = values_df.agg(
        sketch.alias("commonest"), F.count("value").alias("total_rows")
    )
    return summary_df.select(F.inline("commonest"), "total_rows").toDF(
        "value", "row_estimate", "total_rows"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Return {xxhash64: fraction of rows} for each key, including null, that exceeds one task's share of a sample."""
    max_keys = min(get_parallelism(df.sparkSession), MAX_HOT_KEYS)
    sample_df = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    top_keys = frequent_values(sample_df, F.xxhash64(*keys), max_keys).collect()
    return {
        key_hash: estimate / total
        for key_hash, estimate, total in top_keys
        if estimate * max_keys > total
    }
