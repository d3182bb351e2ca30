import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm import bpe, queries
from tests.comparison import to_multiset, get_physical_plan, to_tuples
from tests.llm.corpora import documents, make_edge_case_documents, load_sample_documents

FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "<|",
    "</w>",
    "'s",
    "'LL",
    "aaaaa",
    "12",
    "...",
]
FRAGMENTS += [" ", "  ", "\n", "\x1c", "\x85", "\xa0", "\u200b"]
FRAGMENTS += ["ΟΔΟΣ", "İ", "ǅ", "ſ", "😀", "中文", "e\u0301", "\u1dfb\u0323"]


@pytest.fixture(scope="module", params=[queries.WORD_BPE_FILE, "byte_bpe_50k.json"])
def tokenizers(request):
    path = queries.tokenizer_path(request.param)
    return bpe.BytePairTokenizer(path), Tokenizer.from_file(path)


def reference_round_trip(reference, texts):
    encodings = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (encoding.ids, reference.decode(encoding.ids, skip_special_tokens=False))
        for encoding in encodings
    ]


def assert_matches_reference(tokenizers, texts):
    tokenizer, reference = tokenizers
    results = [
        tuple(row.values())
        for row in tokenizer.round_trip(pa.array(texts, pa.string())).to_pylist()
    ]
    comparisons = zip(
        texts, results, reference_round_trip(reference, texts), strict=True
    )
    assert [text for text, actual, expected in comparisons if actual != expected] == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_round_trip_matches_reference_on_edge_case_texts(tokenizers, texts):
    assert_matches_reference(tokenizers, texts)


def test_round_trip_matches_reference_on_first_two_unicode_planes(tokenizers):
    chars = (
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert_matches_reference(
        tokenizers, [f"a{char}\u0323 1{char}!{char}" for char in chars]
    )


def test_decode_matches_reference_on_random_token_ids(tokenizers):
    tokenizer, reference = tokenizers
    rng = random.Random(1)
    ids = [
        [rng.randrange(rng.choice([300, 60_000])) for _ in range(length)]
        for length in range(200)
    ]
    decoded = tokenizer.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    assert decoded == reference.decode_batch(ids, skip_special_tokens=False)


def test_merges_one_pair_at_a_time_when_result_enables_higher_priority_merge():
    a, b, ab, aba = range(4)
    merges = bpe.MergeTable([(ab, a, aba), (a, b, ab)])
    tokens, offsets = merges.apply(
        np.array([a, b, a, b, a], np.int32), np.array([0, 4, 5])
    )
    assert (tokens.tolist(), offsets.tolist()) == ([aba, b, a], [0, 2, 3])


def test_byte_level_round_trip_is_lossless_on_edge_case_rows(spark):
    tokenizer = bpe.BytePairTokenizer(queries.tokenizer_path("byte_bpe_50k.json"))
    rows = make_edge_case_documents()
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), tokenizer), tokenizer)
    assert to_multiset(decoded_df.select("doc_id", "decoded")) == to_multiset(
        [(doc_id, text or "") for doc_id, text in rows]
    )
    assert bpe.round_trip(documents(spark, []), tokenizer).isEmpty()
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 65],)], "token_ids array<int>"
    )
    assert to_tuples(bpe.decode(invalid_ids_df, tokenizer).select("decoded")) == [
        ("",),
        ("ab",),
    ]


def test_query_matches_reference_with_single_python_udf_node(spark, sample_dir):
    doc_ids, texts = zip(*load_sample_documents(sample_dir))
    reference = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_BPE_FILE))
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), decoded)
            ),
        )
        for doc_id, (ids, decoded) in zip(
            doc_ids, reference_round_trip(reference, texts)
        )
    ]
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert to_multiset(result_df) == to_multiset(expected)
