"""Document fingerprints using one-permutation MinHash, with only built-in Spark functions and no shuffle.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, NIPS 2012). An empty bin is filled from the first non-empty bin in its own random probe sequence, which is the
same for all documents (optimal densification; Shrivastava, ICML 2017). Only the low-order bits of each bin are stored,
and similarity estimates are corrected for the resulting chance collisions (Li and König, WWW 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.expressions import let, array_sum

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4

# Number of independent probes tried first for an empty bin. They nearly always suffice and cost one lookup each.
_NUM_DRAWS = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins` * `bits` bits. Comparison requires identical settings."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < _WORD_BITS
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits one of 1, 2, 4, 8 and 16"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return a hex-encoded sketch of the full text's shingles, ignoring case and the amount of whitespace.

        A text shorter than `shingle_words` forms one shingle. Null, empty and blank texts have the same fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        shingles = let(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingle_hashes
        )
        min_hashes = let(F.sort_array(shingles), self._first_of_each_bin)
        return let(let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity in [0, 1] from two fingerprints. Return null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def decode_word(fingerprint: Column, index: Column) -> Column:
            return F.conv(
                F.substring(fingerprint, index * _WORD_DIGITS + 1, _WORD_DIGITS), 16, 10
            ).cast("bigint")

        def count_mismatched_bins(difference: Column) -> Column:
            mismatch_bits = _bitwise_or_all(
                [F.shiftright(difference, shift) for shift in range(self.bits)]
            )
            return F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        differences = F.transform(
            self._word_places(),
            lambda i: decode_word(left, i).bitwiseXOR(decode_word(right, i)),
        )
        match_rate = (
            1 - array_sum(F.transform(differences, count_mismatched_bins)) / self.bins
        )
        collision_prob = 2.0**-self.bits
        estimate = F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )
        return F.when(left.isNotNull() & right.isNotNull(), estimate)

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + i) for i in range(self.shingle_words))
            ),
        )

    def _bin(self, shingle: Column) -> Column:
        """Return the zero-based bin index, which increases with the signed hash."""
        return (
            F.shiftright(shingle, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _first_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda shingle, i: ~self._bin(shingle).eqNullSafe(
                self._bin(F.get(sorted_hashes, i - 1))
            ),
        )

    def _densified(self, min_hashes: Column) -> Column:
        def fill_empty_bin(sparse: Column, empty_bin: Column) -> Column:
            probes = (
                F.pmod(F.hash(empty_bin, F.lit(attempt)), F.lit(self.bins))
                for attempt in range(_NUM_DRAWS)
            )
            ranked = F.transform(
                min_hashes,
                lambda min_hash: F.struct(
                    F.xxhash64(empty_bin, self._bin(min_hash)), min_hash.alias("least")
                ),
            )
            source_hash = F.coalesce(
                *(F.get(sparse, probe) for probe in probes),
                F.array_min(ranked)["least"]
            )
            # Rehash with the empty bin's index so a chance collision in the low bits isn't repeated across bins.
            return F.xxhash64(source_hash, empty_bin)

        def to_sparse_array(hash_by_bin: Column) -> Column:
            bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))
            return F.transform(bin_indices, lambda i: F.try_element_at(hash_by_bin, i))

        return let(
            let(
                F.map_from_arrays(F.transform(min_hashes, self._bin), min_hashes),
                to_sparse_array,
            ),
            lambda sparse: F.transform(
                sparse,
                lambda min_hash, i: F.coalesce(min_hash, fill_empty_bin(sparse, i)),
            ),
        )

    def _packed(self, bins: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def encode_word(index: Column) -> Column:
            low_bits = [
                F.get(bins, index * bins_per_word + lane).bitwiseAND(2**self.bits - 1)
                for lane in range(bins_per_word)
            ]
            word = _bitwise_or_all(
                [
                    F.shiftleft(bits, lane * self.bits)
                    for lane, bits in enumerate(low_bits)
                ]
            )
            return F.lpad(F.hex(word), _WORD_DIGITS, "0")

        return F.lower(F.array_join(F.transform(self._word_places(), encode_word), ""))

    def _word_places(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _WORD_BITS - 1))


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from each row's full text. Null text is treated as empty.

    Rows are processed independently, so null ids, duplicates and empty input need no special handling.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(docs["text"]))


def _bitwise_or_all(numbers: list[Column]) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), numbers)
