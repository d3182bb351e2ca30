"""Executor-side logic for `near_duplicates`: MinHash signatures, collision counting and candidate verification."""

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from pitwall.llm.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    to_list_array,
    mix64,
    to_struct_array,
)
from pitwall.llm.words import WHITESPACE_TRANSLATION, Words

# A token packs the top 48 bits of a coordinate's minimum hash with the coordinate index in the low byte.
_DROPPED_BITS = 16
COORDINATE_BITS = 8


class MinHash:
    """Links texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` forms one shingle.
    The false negative rate is at most `miss_rate` at the threshold, and much lower for more similar pairs.
    """

    def __init__(
        self,
        percent: int = 75,
        shingle_words: int = 5,
        coordinates: int = 128,
        miss_rate: float = 1e-6,
    ):
        self.percent = percent
        self.shingle_words = shingle_words
        self.coordinates = coordinates
        n, p = coordinates, percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        self.least_matches = sum(prob <= miss_rate for prob in binomial_cdf)
        if not (
            0 < percent <= 100
            and coordinates <= 2**COORDINATE_BITS
            and self.least_matches
        ):
            raise ValueError(
                "percent must be 1 to 100, with enough coordinates for miss_rate but at most 256"
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, digest and MinHash signature (one token per coordinate) of each text's shingle set."""
        shingles, offsets = self._distinct_shingles(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in mix64(coordinates + 1) | 1
            ]
        )
        tokens = min_hashes >> _DROPPED_BITS << COORDINATE_BITS | coordinates
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets.tolist())
        ]
        return to_struct_array(
            n_shingles=sizes,
            set_key=pa.array(digests, pa.binary()),
            signature=to_list_array(
                tokens.ravel().view(np.int64),
                sizes_to_offsets((sizes > 0) * self.coordinates),
            ),
        )

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        shingles, offsets = self._distinct_shingles(texts)
        return to_list_array(shingles.view(np.int64), offsets)

    def links(self, tile: pa.StructArray) -> Iterator[tuple[int, int]]:
        """Yield edges between a tile's groups, verified by exact Jaccard similarity. Skip already connected groups."""
        groups = tile.field("group").to_numpy().copy()
        texts = tile.field("text")
        get_shingles = cache(lambda i: self._shingle_set(texts[i].as_py()))
        for left, right in self._above_match_threshold(tile, groups):
            if groups[left] != groups[right]:
                left_shingles = get_shingles(left)
                right_shingles = get_shingles(right)
                overlap = len(left_shingles & right_shingles)
                if 100 * overlap >= self.percent * (
                    len(left_shingles) + len(right_shingles) - overlap
                ):
                    yield int(groups[left]), int(groups[right])
                    groups[groups == groups[left]] = groups[right]

    def _above_match_threshold(
        self, tile: pa.StructArray, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (left, right) index pairs that are currently in different `groups` and have enough signature matches.

        To avoid duplicates across tiles, a pair is emitted only if the first shared posting list in the left member's
        `prefix` is one of that member's `lists` in this tile.
        """
        is_left, is_right = (
            tile.field(side).to_numpy(zero_copy_only=False)
            for side in ("is_left", "is_right")
        )
        signatures = tile.field("signature").flatten().to_numpy().reshape(len(tile), -1)
        sizes = tile.field("n_shingles").to_numpy()
        prefixes = tile.field("prefix")
        assigned_lists = tile.field("lists")
        for left in np.flatnonzero(is_left).tolist():
            is_right[left] = False
            passes_size_filter = 100 * np.minimum(
                sizes, sizes[left]
            ) >= self.percent * np.maximum(sizes, sizes[left])
            candidates = np.flatnonzero(
                is_right & (groups != groups[left]) & passes_size_filter
            )
            matches = signatures[candidates] == signatures[left]
            prefix = prefixes[left].values.to_numpy()
            is_assigned = np.zeros(self.coordinates, bool)
            is_assigned[assigned_lists[left].values.to_numpy()] = True
            belongs_to_tile = is_assigned[prefix[matches[:, prefix].argmax(axis=1)]]
            for right in candidates[
                belongs_to_tile & (matches.sum(axis=1) >= self.least_matches)
            ].tolist():
                yield left, right

    def _distinct_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return distinct_per_row(
            *Words.of(texts, WHITESPACE_TRANSLATION).shingles(self.shingle_words)
        )

    def _shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.translate(WHITESPACE_TRANSLATION).split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )
