"""Count tokens under a unigram language model, caching Viterbi scores in a trie.

The most likely segmentation of a prefix doesn't depend on what follows it (Kudo, ACL 2018). So each task inserts its
distinct pre-tokens into a trie and computes one forward score per node, however many pre-tokens share that prefix.
The node at which a pre-token ends holds its token count.

Text is split into pre-tokens between any two bytes that are never adjacent in a vocabulary piece. No token can span
such a boundary, so the counts match those from segmenting the full text.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pitwall.llm.arrays import flatten_bytes, row_sums, sliced_udf

# A task resets its trie once it reaches this many nodes (about 70 MB).
MAX_TRIE_NODES = 500_000

_SPACE_MARK = "▁"
_SLICE_BYTES = 4 * 2**20

# A cost is a packed integer: millionths of a nat in the high bits, the token count in the low bits.
# Sums are exact, and ties resolve to fewer tokens.
_COUNT_BITS = 32
_UNITS_PER_NAT = 10**6
_FALLBACK_PENALTY_NATS = 10


class UnigramModel:
    """Vocabulary pieces and their log probabilities. Out-of-vocabulary bytes fall back to one token each."""

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        self.log_probabilities = dict(log_probabilities)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the normal (non-special) pieces of a SentencePiece model. Its normalisation rules aren't applied.

        A unigram model's scores are already log probabilities. A BPE model only has integer ranks, which are
        converted to probabilities using Zipf's law.
        """
        sp = SentencePieceProcessor(model_file=path)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        piece_ids = (
            piece_id
            for piece_id in range(len(sp))
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            sp.id_to_piece(piece_id).replace(_SPACE_MARK, " "): sp.get_score(piece_id)
            for piece_id in piece_ids
        }
        if not all(score.is_integer() for score in scores.values()):
            return cls(scores)
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        return cls(
            {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(scores, 1)
            }
        )


class ForwardTrie:
    """A trie of the pre-tokens seen so far that caches the best segmentation cost of each prefix."""

    def __init__(self, model: UnigramModel, max_nodes: int = MAX_TRIE_NODES) -> None:
        pieces = {
            piece.encode(): _token_cost(score)
            for piece, score in model.log_probabilities.items()
        }
        self._fallback = _token_cost(
            min(model.log_probabilities.values(), default=0) - _FALLBACK_PENALTY_NATS
        )
        # A suffix that isn't itself a piece gets the sentinel cost 0, meaning a longer piece may still end here.
        self._endings = {
            piece[offset:]: 0 for piece in pieces for offset in range(1, len(piece))
        } | pieces
        self._is_cut = np.ones((256, 256), bool)
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            self._is_cut[pair] = False
        self._max_nodes = max_nodes
        self._children: dict[int, int] = {}
        self._costs = [0]

    def __len__(self) -> int:
        return len(self._children)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._is_cut[data[:-1], data[1:]]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        distinct = pre_tokens.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self.insert, distinct), np.int64, len(distinct))
        return pa.array(
            row_sums(
                counts[pre_tokens.indices.to_numpy()], np.searchsorted(starts, offsets)
            )
        )

    def insert(self, pre_token: bytes) -> int:
        """Insert `pre_token` and return its token count. Only prefixes not already in the trie are scored."""
        if len(self._children) >= self._max_nodes:
            self._children, self._costs = {}, [0]
        children = self._children
        costs = self._costs
        suffix_costs = self._endings
        node, path = 0, [0]
        for byte in pre_token:
            edge = node << 8 | byte
            child = children.get(edge)
            if child is None:
                end = len(path)
                best_cost = costs[node] + self._fallback
                for start in range(end - 1, -1, -1):
                    piece_cost = suffix_costs.get(pre_token[start:end])
                    if piece_cost is None:
                        break
                    if (
                        piece_cost
                        and (cost := costs[path[start]] + piece_cost) < best_cost
                    ):
                        best_cost = cost
                child = children[edge] = len(costs)
                costs.append(best_cost)
            node = child
            path.append(node)
        return costs[node] & (1 << _COUNT_BITS) - 1


def with_token_counts(
    docs: DataFrame, model: UnigramModel, max_trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Add an `n_tokens` column with the number of tokens in the most likely segmentation of each full text.

    As in SentencePiece, a space is prepended to the text. Null or empty text has zero tokens. Any existing
    `n_tokens` column is replaced. Rows are processed independently, so null ids, duplicates and empty input need
    no special handling.
    """
    prefixed = F.when(
        docs["text"] != "",
        F.concat(F.lit(" "), F.replace(docs["text"], F.lit(_SPACE_MARK), F.lit(" "))),
    )
    count_tokens = sliced_udf(
        ForwardTrie(model, max_trie_nodes).count_texts, "bigint", _SLICE_BYTES
    )
    return docs.withColumn("n_tokens", count_tokens(prefixed))


def _token_cost(log_probability: float) -> int:
    return round(-log_probability * _UNITS_PER_NAT) << _COUNT_BITS | 1
