import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import queries
from pitwall.llm.repeated_passages import remove_repeated_passages
from pitwall.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.comparison import to_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    random_text,
    load_sample_documents,
)


def brute_force_passage_removal(rows, window_bytes):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(data[i : i + window_bytes])
        for data in encoded_texts
        for i in range(len(data) - window_bytes + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        mask = bytearray(len(data))
        for i in range(len(data) - window_bytes + 1):
            if window_counts[hash(data[i : i + window_bytes])] > 1:
                mask[i : i + window_bytes] = b"x" * window_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


def run_passage_removal(spark, rows, **options):
    result = remove_repeated_passages(documents(spark, rows), **options).collect()
    return to_multiset(
        [
            (doc_id, size, tuple(map(tuple, spans)), bytes(deduped))
            for doc_id, size, spans, deduped in result
        ]
    )


def assert_suffix_and_lcp_arrays(data, limit):
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(array)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )
    prefixes = [data[offset : offset + limit] for offset in suffix_array]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(array, suffix_array, limit).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\x00" * 7, b"a", b"ab" * 9, b"\xff"]), max_size=40
    ),
    st.integers(1, 50),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, limit):
    assert_suffix_and_lcp_arrays(b"".join(parts), limit)


def test_lcp_array_is_correct_for_long_repetitive_text():
    rng = random.Random(1)
    passages = [random_text(rng, length).encode() for length in (1, 3, 10, 60)]
    assert_suffix_and_lcp_arrays(b"".join(rng.choices(passages, k=220)), 200)


def test_merge_runs_finds_duplicates_across_runs():
    values = np.array(
        [b"a\x00", b"c\xff", b"dd", b"a\x01", b"c\xff", b"bb", b"dd", b"\xffa"], "S2"
    )
    distinct, duplicates = merge_runs(values, np.split(np.arange(8), [3, 5]))
    assert values[distinct].tolist() == sorted(
        set(values.tolist())
    ) and duplicates.tolist() == [1, 2, 4, 6]


def test_passages_near_min_length_and_edge_cases_match_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for length in (199, 200, 201, 450):
        passage = "".join(rng.choices("abcdefgh", k=length))
        texts += [
            f"{random_text(rng, 50)}<{passage}>{random_text(rng, 50)}",
            f"{random_text(rng, 9)}[{passage}",
            passage + "]",
        ]
    repeated_text = random_text(rng, 50)
    first_half = "é" * 60
    second_half = random_text(rng, 25)
    texts += [
        f"{repeated_text} | {repeated_text}",
        "ab" * 100,
        "cd" * 101,
        "y" * 200,
        "w" * 201,
    ]
    texts += [
        first_half,
        second_half,
        first_half + second_half,
        "è" + "ñ" * 99 + "!é",
        "Ũ" + "ñ" * 99 + "!è",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    assert run_passage_removal(spark, rows) == to_multiset(
        list(brute_force_passage_removal(rows, 200))
    )


@pytest.mark.parametrize(("window_bytes", "shard_bytes"), [(12, 300), (50, 2000)])
def test_finds_repeats_when_skewed_anchor_spans_multiple_shards(
    spark, as_if_large, window_bytes, shard_bytes
):
    rng = random.Random(3)
    shared_text = "the same line in each of these documents"[: window_bytes * 4 // 5]
    rows = [
        (doc_id, shared_text.join("".join(rng.choices("abc", k=12)) for _ in range(2)))
        for doc_id in range(400)
    ]
    actual = run_passage_removal(
        spark, rows, window_bytes=window_bytes, shard_bytes=shard_bytes
    )
    assert actual == to_multiset(list(brute_force_passage_removal(rows, window_bytes)))


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_passage_removal(
            load_sample_documents(sample_dir), 200
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_passage_removal(spark, [])
