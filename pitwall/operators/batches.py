"""Split a backlog into consecutive batches."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` batches of similar size, ascending by the numeric or timestamp `order_col`.

    Every row is in exactly one batch. Rows with equal `order_col` values share a batch, and nulls go in the first.
    A batch is empty only if there are fewer distinct values than batches.
    """
    if num_batches == 1:
        return [df]
    sort_key = order_col.cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        df.select(sort_key.alias("moment"))
        .distinct()
        .approxQuantile("moment", probabilities, 0.001)
    )
    bounds = [float("-inf"), *(quantiles or [0.0] * len(probabilities)), float("inf")]
    first, *rest = [
        (sort_key > start) & (sort_key <= end) for start, end in pairwise(bounds)
    ]
    return [df.filter(condition) for condition in (first | sort_key.isNull(), *rest)]
