"""Vectorised word tokenisation and shingle hashing, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pitwall.llm.arrays import (
    sizes_to_offsets,
    to_byte_strings,
    sliding_uint64_view,
    mix64,
    concat_ranges,
)

_SPACE = ord(" ")
_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_POSITION_MULTIPLIER = 0x9E3779B97F4A7C15


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(character for character in map(chr, range(128)) if not character.isalnum())
)


@dataclass(frozen=True)
class Words:
    """Tokenised texts: each word's span in the normalised `folded` bytes, its 64-bit hash, and per-text offsets."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        contents = to_byte_strings(texts)
        folded = b" ".join([b"", *contents, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(folded, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        bounds = np.searchsorted(
            starts, sizes_to_offsets([len(content) + 1 for content in contents])
        )
        return cls(
            folded, starts, ends, _word_hashes(folded, starts, ends - starts), bounds
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def with_stems(
        self, longest_ending: int, shortest_stem: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all words and their stems, with per-text offsets. Both lengths are in bytes.

        A stem is a word with a suffix of up to `longest_ending` bytes removed. Stems are hashed the same way as words.
        """
        lengths = self.ends - self.starts
        num_forms = 1 + np.clip(lengths - shortest_stem, 0, longest_ending)
        hashes = _word_hashes(
            self.folded,
            np.repeat(self.starts, num_forms),
            concat_ranges(lengths - num_forms + 1, num_forms),
        )
        return hashes, sizes_to_offsets(num_forms)[self.bounds]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's `width`-word shingles, in order, with per-text offsets.

        A shorter text with at least one word yields one shingle, hashed as if `width` equalled its word count.
        """
        text_starts = self.bounds[:-1] + np.arange(len(self.counts)) * width
        padded = np.zeros(len(self.hashes) + (len(self.counts) + 1) * width, np.uint64)
        padded[concat_ranges(text_starts, self.counts)] = self.hashes
        sums = np.zeros(len(padded) - width, np.uint64)
        for offset in reversed(range(width)):
            sums *= _POSITION_MULTIPLIER
            sums += padded[offset : offset + len(sums)]
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix64(
            sums[concat_ranges(text_starts, shingle_counts)]
        ), sizes_to_offsets(shingle_counts)


def _word_hashes(folded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word in eight-byte blocks. Most words fit in a single block."""
    blocks = sliding_uint64_view(folded)
    hashes = mix64(blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    )
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_index = np.repeat(long_words, extra_blocks)
    offset = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
    tail_blocks = (
        blocks[starts[word_index] + offset]
        & _BYTE_MASKS[np.minimum(lengths[word_index] - offset, 8)]
    )
    np.add.at(hashes, word_index, mix64(mix64(tail_blocks) + offset.view(np.uint64)))
    return mix64(hashes)
