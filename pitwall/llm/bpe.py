"""Byte-pair encoding and decoding with a `tokenizers` file, using vectorized merge rounds in NumPy.

The distinct words in about 1 MB of text are stored in one flat symbol array. Each round looks up the rank of every
new adjacent pair by binary search over the sorted pair keys, then merges the lowest-ranked pair in every word
at once. Fully merged words are removed from the array. Rows are independent, so there is no shuffle.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pitwall.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    owners,
    concat_ranges,
    run_start_mask,
    sliced_udf,
    iter_strings,
    to_struct_array,
)
from pitwall.llm.pretokenizer import PreTokenizer

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules as (left, right, result) token ids, ordered by rank."""

    def __init__(self, rules: list[tuple[int, int, int]]) -> None:
        left_ids, right_ids, result_ids = np.array(rules, np.int32).reshape(-1, 3).T
        keys = _pack_pair_keys(left_ids, right_ids)
        sort_order = np.argsort(keys)
        # Append a maximum-value sentinel so binary search always returns a valid index.
        self._keys = np.append(keys[sort_order], np.iinfo(np.int64).max)
        self._ranks = np.append(sort_order, _NO_MERGE).astype(np.int32)
        self._results = result_ids
        # All occurrences of a pair in a word can merge at once, unless a higher-priority merge uses the result.
        min_rank = {
            token: rank
            for rank, rule in reversed(list(enumerate(rules)))
            for token in rule[:2]
        }
        self._is_one_by_one = np.array(
            [min_rank.get(rule[2], rank) < rank for rank, rule in enumerate(rules)],
            bool,
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the `symbols` of non-empty words and return the token ids and new word offsets."""
        tokens = np.full(len(symbols), -1, np.int32)
        positions, word_ids = np.arange(len(symbols), dtype=np.int32), owners(
            offsets
        ).astype(np.int32)
        symbols, ranks = symbols.copy(), np.full(len(symbols), _NO_MERGE, np.int32)
        new_pairs = positions[:-1]
        while len(symbols):
            new_pairs = new_pairs[word_ids[new_pairs] == word_ids[new_pairs + 1]]
            ranks[new_pairs] = self._rank(symbols[new_pairs], symbols[new_pairs + 1])
            starts = np.flatnonzero(run_start_mask(word_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            tokens[positions[finished_idx]] = symbols[finished_idx]

            merge_idx = self._without_conflicts(
                np.flatnonzero(is_active & (ranks == min_ranks)), ranks, word_ids
            )
            symbols[merge_idx], ranks[merge_idx], is_active[merge_idx + 1] = (
                self._results[ranks[merge_idx]],
                _NO_MERGE,
                False,
            )
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_idx] = True
            active_idx = np.flatnonzero(is_active)
            symbols, positions, word_ids, ranks, is_merged = (
                a[active_idx] for a in (symbols, positions, word_ids, ranks, is_merged)
            )
            new_pairs = np.flatnonzero(is_merged[:-1] | is_merged[1:])
        return tokens[tokens >= 0], sizes_to_offsets(tokens >= 0)[offsets]

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left_ids, right_ids)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def _without_conflicts(
        self, pairs: np.ndarray, ranks: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Resolve overlapping pairs, as in `aaaa`, by keeping every other pair from the left."""
        indices = np.arange(len(pairs))
        index_in_run = indices - np.maximum.accumulate(
            np.where(run_start_mask(pairs - indices), indices, 0)
        )
        can_merge = run_start_mask(word_ids[pairs]) | ~self._is_one_by_one[ranks[pairs]]
        return pairs[(index_in_run & 1 == 0) & can_merge]


class BytePairTokenizer:
    """A byte-level BPE tokenizer, loaded from the local `tokenizers` JSON file at `path`.

    Output matches that library's `encode(text, add_special_tokens=False)` without truncation or padding, and its
    `decode(ids, skip_special_tokens=False)`. The tokenizer is serialized with tasks, so executors don't need the file.
    """

    def __init__(self, path: str) -> None:
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        has_unsupported_options = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            model["type"] != "BPE"
            or has_unsupported_options
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._pre_tokenizer = PreTokenizer(config, Tokenizer.from_str(content))

        vocab, alphabet = model["vocab"], _byte_alphabet()
        self._byte_ids = np.array([vocab[symbol] for symbol in alphabet], np.int32)
        word_suffix = model.get("end_of_word_suffix") or ""
        self._last_byte_ids = np.array(
            [vocab[symbol + word_suffix] for symbol in alphabet], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        # Without a decoder, decoding joins the token strings with spaces.
        self._joint = b"" if decoder else b" "
        special_ids = self._pre_tokenizer.special_ids
        id_to_bytes = {
            token_id: (
                bytes(map(alphabet.get, token))
                if decoder and token not in special_ids
                else token.encode()
            )
            for token, token_id in (vocab | special_ids).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_counts, special_tokens = [], [], {}
        for text in iter_strings(texts):
            row_start = len(words)
            for i, segment in enumerate(self._pre_tokenizer.passages(text)):
                if i % 2:
                    special_tokens[len(words)] = self._pre_tokenizer.special_ids[
                        segment
                    ]
                words += [segment] if i % 2 else self._pre_tokenizer.words(segment)
            word_counts.append(len(words) - row_start)
        words = pa.array(words, pa.large_string()).dictionary_encode()

        tokens, offsets = self._encode_words(words.dictionary)
        word_ids = words.indices.to_numpy()
        starts = offsets[word_ids]
        sizes = np.diff(offsets)[word_ids]
        starts[list(special_tokens)], sizes[list(special_tokens)] = (
            len(tokens) + np.arange(len(special_tokens)),
            1,
        )
        tokens = np.append(tokens, np.fromiter(special_tokens.values(), np.int32))
        return to_list_array(
            tokens[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[sizes_to_offsets(word_counts)],
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        offsets = sizes_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        is_known = token_bytes.is_valid().to_numpy(zero_copy_only=False)
        joined = pc.binary_join(
            to_list_array(token_bytes.drop_null(), sizes_to_offsets(is_known)[offsets]),
            self._joint,
        )
        return pa.array(iter_strings(joined), pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        token_ids = self.encode(texts)
        return to_struct_array(token_ids=token_ids, decoded=self.decode(token_ids))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(words)
        symbols = self._byte_ids[data]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self._last_byte_ids[data[last_byte_idx]]
        return self._merges.apply(symbols, offsets)


def encode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Tokenize each document's full text into a `token_ids` column, replacing any existing column of that name.

    Null and empty texts have no tokens. Rows are independent, so null ids, duplicates and empty input need no
    special handling.
    """
    return docs.withColumn(
        "token_ids", sliced_udf(tokenizer.encode, "array<int>")(docs["text"])
    )


def decode(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Null and unknown ids are skipped; a null array decodes to ''."""
    return df.withColumn(
        "decoded", sliced_udf(tokenizer.decode, "string")(df["token_ids"])
    )


def round_trip(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Compute `decode(encode(docs))` in a single Python UDF pass."""
    return_type = "struct<token_ids: array<int>, decoded: string>"
    result = sliced_udf(tokenizer.round_trip, return_type)(docs["text"])
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes represent themselves; the rest use code points from U+0100."""
    placeholders = map(chr, range(256, 512))
    return {
        (
            chr(byte) if chr(byte).isprintable() and byte != 32 else next(placeholders)
        ): byte
        for byte in range(256)
    }
