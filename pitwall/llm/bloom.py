"""A bounded-size Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size ranges from 1 MB to 32 MB. Beyond four million hashes, false positives increase; there are no false negatives.
_LEAST_INDEX_BITS, _MOST_INDEX_BITS = 17, 22

# The high bits of a hash select a word, and the 6-bit field at each of these shifts selects a bit to set in it.
_HASH_SHIFTS = (0, 6, 12)


class BloomFilter:
    """A Bloom filter over the bigint hashes in `column` of a materialized DataFrame."""

    def __init__(self, df: DataFrame, column: str) -> None:
        index_bits = min(
            max(df.count().bit_length() + 1, _LEAST_INDEX_BITS), _MOST_INDEX_BITS
        )
        self._shift = 64 - index_bits
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _HASH_SHIFTS
        )
        by_word = df.groupBy(F.shiftrightunsigned(column, self._shift).alias("place"))
        nonzero_words = by_word.agg(F.bit_or(F.expr(mask_expr)).alias("word")).toArrow()
        words = np.zeros(2**index_bits, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        self._words = df.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that may be in the filter."""
        words = self._words.value[(hashes >> self._shift).view(np.int64)]
        indices = np.flatnonzero(words)
        for shift in _HASH_SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices
