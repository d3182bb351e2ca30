import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from pitwall.llm import queries
from pitwall.llm.token_counts import ForwardTrie, UnigramModel, with_token_counts
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import documents, make_edge_case_documents, load_sample_documents

SMALL_MODEL = {
    "a": -2,
    "b": -2,
    "ab": -4,
    "ba": -3,
    "aab": -7,
    "bbb": -1.5,
    " a": -1,
    "é": -3,
    "éa": -1,
}


def enumerate_segmentations(text):
    """Yield (cost, token count) for every segmentation of `text`.

    Out-of-vocabulary characters incur a high cost and fall back to one token per byte.
    """
    if not text:
        yield 0, 0
    for end in range(1, len(text) + 1):
        prefix = text[:end]
        num_bytes = len(text[:end].encode())
        if prefix in SMALL_MODEL or end == 1:
            cost, count = (
                (-SMALL_MODEL[prefix], 1)
                if prefix in SMALL_MODEL
                else (17 * num_bytes, num_bytes)
            )
            yield from (
                (cost + suffix_cost, count + suffix_count)
                for suffix_cost, suffix_count in enumerate_segmentations(text[end:])
            )


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(
        queries.tokenizer_path(queries.SENTENCEPIECE_FILE)
    )


def reference_token_counts(model, rows):
    """Count tokens by segmenting each full text, without pre-tokenization or a trie."""
    pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", -15.0) for byte in range(256)),
        *model.log_probabilities.items(),
    ]
    tokenizer = Tokenizer(Unigram(pieces, unk_id=0, byte_fallback=True))
    return [
        (doc_id, len(tokenizer.encode(f" {text}")) if text else 0)
        for doc_id, text in rows
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é中", max_size=9), min_size=1), st.sampled_from([3, 1000]))
def test_counts_use_most_likely_segmentation_and_break_ties_by_fewest_tokens(
    texts, max_nodes
):
    counts = ForwardTrie(UnigramModel(SMALL_MODEL), max_nodes).count_texts(
        pa.array(texts)
    )
    assert counts.to_pylist() == [
        min(enumerate_segmentations(text))[1] for text in texts
    ]


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(UnigramModel(SMALL_MODEL))
    trie.count_texts(pa.array([" abab abba abab", " ab"]))
    assert len(trie) == len(" abab") + len("ba")


def test_edge_case_counts_match_reference(spark, model):
    rows = make_edge_case_documents()
    counts = with_token_counts(documents(spark, rows), model).select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(counts) == to_multiset(reference_token_counts(model, rows))
    assert with_token_counts(documents(spark, []), model).isEmpty()


def test_query_matches_reference_and_approximates_sentencepiece_bpe(
    spark, sample_dir, model
):
    rows = load_sample_documents(sample_dir)
    counts = to_tuples(
        queries.unigram_token_counts(spark, sample_dir).select("doc_id", "n_tokens")
    )
    assert to_multiset(counts) == to_multiset(reference_token_counts(model, rows))
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_FILE)
    )
    token_ids = tokenizer.encode([text for _, text in rows])
    assert sum(dict(counts).values()) == pytest.approx(
        sum(map(len, token_ids)), rel=0.04
    )
