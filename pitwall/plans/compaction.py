"""Compaction of the small files that appends leave in a partitioned table.

Anything collected to the driver has one row per table partition.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitwall.functions.values import null_safe_isin
from pitwall.operators.sizing import collect_bounded
from pitwall.scratch import checkpoint, materialize
from pitwall.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the original rows."""


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merge any pending patches, and rewrite the partitions that have more files than their size requires.

    Row counts and checksums are verified twice: on the repartitioned rows before any file is replaced, and on
    the table afterwards. Returns row_count, files_before and files_after per partition.
    """
    partition_by = table.partition_column()
    if partition_by is None:
        raise ValueError(f"{table.identifier} is not partitioned")
    df = table.fold().read()
    stats_before = materialize(_compute_partition_stats(df, partition_by))
    partitions = _collect_partition_stats(stats_before)
    fragmented = {
        value: row
        for value, row in partitions.items()
        if row["files"] > math.ceil(row["bytes"] / target_file_bytes)
    }

    stats_after = stats_before
    if fragmented:
        sizes = {value: row["bytes"] for value, row in fragmented.items()}
        compacted_df = checkpoint(
            _repartition_by_file_size(df, partition_by, sizes, target_file_bytes)
        )
        checksums = _compute_partition_checksums(compacted_df, partition_by)
        _verify_checksums(
            checksums,
            fragmented,
            f"The regrouped rows of {table.identifier} differ; it is left as it was",
        )
        table.replace_partitions(compacted_df, partition_by, rebalance=False)
        stats_after = materialize(_compute_partition_stats(table.read(), partition_by))
        _verify_checksums(
            stats_after,
            partitions,
            f"{table.identifier} does not hold the same rows after compaction",
        )

    files_after = stats_after.select(
        F.col(partition_by).alias("_partition"), F.col("files").alias("files_after")
    )
    return stats_before.join(
        files_after, F.equal_null(partition_by, "_partition")
    ).select(
        partition_by, "row_count", F.col("files").alias("files_before"), "files_after"
    )


def _repartition_by_file_size(
    df: DataFrame, partition_by: str, sizes: Mapping[object, int], file_bytes: int
) -> DataFrame:
    """Distribute each table partition in `sizes` across one task per output file. Small files share a task."""
    file_counts = [math.ceil(size / file_bytes) for size in sizes.values()]
    num_tasks = max(
        math.ceil(sum(sizes.values()) / file_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    # Wrap each partition value in an array so that null can be looked up like any other value.
    partition_values = F.array(
        *(
            F.array(F.lit(value).cast(df.schema[partition_by].dataType))
            for value in sizes
        )
    )
    position = F.array_position(partition_values, F.array(partition_by)).cast("int")
    first_file = F.element_at(F.lit(list(accumulate(file_counts, initial=0))), position)
    file_offset = F.pmod(
        F.hash("_metadata.file_path", "_metadata.row_index"),
        F.element_at(F.lit(file_counts), position),
    )
    task_id = F.pmod(first_file + file_offset, F.lit(num_tasks))
    return (
        df.filter(null_safe_isin(F.col(partition_by), sizes))
        .repartitionById(num_tasks, task_id)
        .select(*df.columns)
    )


def _compute_partition_checksums(
    df: DataFrame, partition_by: str, **metrics: Column
) -> DataFrame:
    """Sum `metrics` per partition, along with a row count and checksum that detect lost, added or modified rows."""
    metrics |= {"row_count": F.lit(1), "checksum": F.hash(*df.columns)}
    agg_exprs = (F.sum(metric).alias(name) for name, metric in metrics.items())
    partial_sums = df.groupBy(partition_by, F.spark_partition_id()).agg(*agg_exprs)
    # A per-task checksum fits in a bigint, which is fast to sum. The total for a table partition could overflow.
    widened_df = partial_sums.withColumn(
        "checksum", F.col("checksum").cast("decimal(38, 0)")
    )
    return widened_df.groupBy(partition_by).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def _compute_partition_stats(df: DataFrame, partition_by: str) -> DataFrame:
    is_first_row = (F.col("_metadata.row_index") == 0).cast("int")
    return _compute_partition_checksums(
        df,
        partition_by,
        files=is_first_row,
        bytes=is_first_row * F.col("_metadata.file_size"),
    )


def _collect_partition_stats(stats_df: DataFrame) -> dict[object, Row]:
    return {row[0]: row for row in collect_bounded(stats_df, "partitions")}


def _verify_checksums(
    stats_df: DataFrame, expected: Mapping[object, Row], error_message: str
) -> None:
    def extract_checksums(stats: Mapping[object, Row]) -> dict[object, tuple]:
        return {
            value: (row["row_count"], row["checksum"]) for value, row in stats.items()
        }

    if extract_checksums(_collect_partition_stats(stats_df)) != extract_checksums(
        expected
    ):
        raise CompactionError(error_message)
