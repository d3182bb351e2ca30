"""Skew-tolerant window functions over ordered groups of any size.

A regular window sends a whole group to one task. Here, a group that takes up much of a task's share of the rows
is first divided into slices at sampled split points. Window functions run on each slice independently, and the
results are then corrected across slice boundaries using one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.operators.sizing import fits_broadcast
from pitwall.scratch import materialize
from pitwall.session import get_parallelism

# The number of split points to sample. This bounds the broadcast data: the split points and one summary per slice.
_SPLITS_PER_TASK = 16
_MAX_SPLITS = 50_000

# A group with fewer sampled rows than this is too small to need splitting.
_MIN_SPLITS = 6


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Add window columns per group of `keys`, ordered by `order_by`, which must be non-null and unique in each group.

    - `position`: the 1-based row number within the group
    - `previous`: the last non-null `value_col` (by default `order_by`) in the preceding rows
    - `following`: the `order_by` value of the next row

    A large input is read more than once, so it is materialized first unless `is_stored` is set.
    """
    value_col = value_col or order_by
    if not is_stored and not fits_broadcast(df):
        df = materialize(df)
    if keys and fits_broadcast(df):
        return _apply_window_functions(df, keys, order_by, value_col)
    keyed_df = df.withColumn("_group", F.struct(*keys or [F.lit(0)]))
    split_points, max_splits = _sample_split_points(keyed_df, order_by)
    if keys and not max_splits:
        return _apply_window_functions(df, keys, order_by, value_col)

    sliced_df = _with_slice(keyed_df, order_by, split_points, max_splits)
    boundaries = _compute_slice_boundaries(
        sliced_df.filter("_is_cut"), order_by, value_col
    )
    windowed_df = _apply_window_functions(
        sliced_df, [*keys, "_slice"], order_by, value_col
    )
    return windowed_df.join(
        F.broadcast(boundaries), ["_group", "_slice"], "left"
    ).select(
        *df.columns,
        (F.col("position") + F.coalesce("_rows_before", F.lit(0))).alias("position"),
        F.coalesce("previous", "_value_before").alias("previous"),
        F.coalesce("following", "_order_after").alias("following"),
    )


def _apply_window_functions(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return df.withColumns(
        {
            "position": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "previous": F.last(value_col, ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
            "following": F.lead(order_by).over(window),
        }
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample_split_points(keyed_df: DataFrame, order_by: str) -> tuple[DataFrame, int]:
    """Return the sorted split points (`_cuts`) of each large group, and the maximum number in any group."""
    sample_size = min(
        _SPLITS_PER_TASK * get_parallelism(keyed_df.sparkSession), _MAX_SPLITS
    )
    sample_df = (
        keyed_df.select("_group", order_by)
        .sample(sample_size / max(keyed_df.count(), sample_size), seed=0)
        .limit(_MAX_SPLITS)
    )
    group_samples = sample_df.groupBy("_group").agg(
        F.sort_array(F.collect_list(order_by)).alias("_cuts")
    )
    split_points = materialize(group_samples.filter(F.size("_cuts") >= _MIN_SPLITS))
    return split_points, split_points.agg(F.max(F.size("_cuts"))).first()[0] or 0


def _with_slice(
    keyed_df: DataFrame, order_by: str, split_points: DataFrame, max_splits: int
) -> DataFrame:
    """Add `_is_cut` and `_slice`, the number of the group's split points at or before the row.

    Both are null for groups without split points.
    """
    initial_df = split_points.withColumns({"_is_cut": F.lit(True), "_slice": F.lit(0)})
    sliced_df = keyed_df.join(F.broadcast(initial_df), "_group", "left")
    # Binary search with one projection per bit. This stays in codegen, which reads the split points without copying.
    for bit in reversed(range(max_splits.bit_length())):
        candidate = f"_slice + {2**bit}"
        sliced_df = sliced_df.withColumn(
            "_slice",
            F.expr(
                f"if(get(_cuts, {candidate} - 1) <= {order_by}, {candidate}, _slice)"
            ),
        )
    return sliced_df.drop("_cuts")


def _compute_slice_boundaries(
    sliced_df: DataFrame, order_by: str, value_col: str
) -> DataFrame:
    """Compute each slice's preceding row count, last preceding non-null value and next `order_by` value in its group."""
    summaries = sliced_df.groupBy("_slice", "_group").agg(
        F.count("*").alias("rows"),
        F.min(order_by).alias("first_order"),
        F.max_by(value_col, F.when(F.isnotnull(value_col), F.col(order_by))).alias(
            "last_value"
        ),
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    return summaries.select(
        "_group",
        "_slice",
        F.sum("rows").over(_preceding_rows_frame(window)).alias("_rows_before"),
        F.last("last_value", ignorenulls=True)
        .over(_preceding_rows_frame(window))
        .alias("_value_before"),
        F.lead("first_order").over(window).alias("_order_after"),
    )
