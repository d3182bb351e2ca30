"""Split labelled rows into training and holdout sets for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_FRACTION = 0.2


def held_out(
    label_col: str, *keys: str, seed: int = 0, fraction: float = HOLDOUT_FRACTION
) -> Column:
    """Flag a pseudorandom `fraction` of labelled rows as holdout. The split is deterministic in `keys` and `seed`."""
    uniform_hash = F.xxhash64(F.lit(seed), *keys) / 2.0**64 + 0.5
    return F.col(label_col).isNotNull() & (uniform_hash < fraction)


def is_training_row(label_col: str) -> Column:
    return F.col(label_col).isNotNull() & ~F.col("held_out")
