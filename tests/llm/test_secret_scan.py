"""Tests for secret scanning. All credentials in this file are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import queries, randomness
from pitwall.llm.secret_scan import SHAPED_KINDS, mask_secrets, with_secrets
from tests.comparison import to_multiset, get_physical_plan, to_tuples
from tests.llm.corpora import documents, make_edge_case_documents, load_sample_documents
from tests.llm.span_reports import expected_report, collect_spans, find_regex_spans

RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}

NON_RANDOM_STRINGS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndAttribute",
    "convert_utf8_to_utf16_little_endian",
    "/usr/lib/python3/dist-packages/setuptools",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "top10-places-to-visit-in-summer2024",
    "31415926535897932384626433832795",
    "testParseHttp2HeaderContinuation",
]


def random_secret(rng, encoding, length):
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def find_random_strings(spark, texts):
    spans_by_id = dict(
        collect_spans(
            with_secrets(documents(spark, list(enumerate(texts)))),
            "secrets",
            ["random"],
        )
    )
    return [
        [text[start:end] for _, start, end in spans_by_id[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_pattern_secrets_match_reference_regexes_on_fuzzed_and_edge_case_rows(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "secret",
        "toKen",
        "=",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
        "AKIA",
    ]
    parts += ["ABCDEF", "0123456789abcdef", "1234567", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, "😀 token=abcd1234 " * 20_000]),
        *make_edge_case_documents(),
    ]
    actual = collect_spans(
        with_secrets(documents(spark, rows)), "secrets", SHAPED_KINDS
    )
    assert to_multiset(actual) == to_multiset(
        [(doc_id, find_regex_spans(RULES, text)) for doc_id, text in rows]
    )
    assert {span[0] for _, spans in actual for span in spans} == set(SHAPED_KINDS)
    assert with_secrets(documents(spark, [])).isEmpty()


def test_query_detects_pattern_secrets_without_flagging_prose(spark, sample_dir):
    findings_df = queries.secret_findings(spark, sample_dir)
    assert "Python" not in get_physical_plan(findings_df)
    texts = dict(load_sample_documents(sample_dir))
    rows = to_tuples(findings_df)
    assert to_multiset([row[:-1] for row in rows]) == to_multiset(
        [row[:-1] for row in expected_report(RULES, texts.items())]
    )
    assert all(any(row[1:4]) for row in rows if row[-1])


def test_randomness_scores_are_standard_normal_on_random_strings(spark):
    rng = random.Random(2)
    rows = [
        (name, random_secret(rng, name, 300))
        for name in randomness.ENCODINGS
        for _ in range(100)
    ]
    strings = spark.createDataFrame(rows, "name string, value string")
    strings = strings.withColumn("encoding", randomness.infer_encoding(F.col("value")))
    assert strings.filter("encoding.name != name").isEmpty()
    scores = strings.select(
        randomness.randomness_scores(F.col("value"), F.col("encoding")).alias("z")
    ).select("z.*")
    scores = np.array(to_tuples(scores))
    assert scores.mean(axis=0) == pytest.approx(0, abs=0.12) and scores.std(
        axis=0
    ) == pytest.approx(1, abs=0.1)


def test_detects_random_tokens_and_ignores_non_random_strings(spark):
    rng = random.Random(3)
    tokens = [
        random_secret(rng, name, 40)
        for name in randomness.ENCODINGS
        if name != "hex"
        for _ in range(40)
    ]
    findings = find_random_strings(
        spark, [f"é {value}, and so on" for value in (*NON_RANDOM_STRINGS, *tokens)]
    )
    assert findings[: len(NON_RANDOM_STRINGS)] == [[]] * len(NON_RANDOM_STRINGS)
    assert (
        np.mean(
            [
                detected == [token]
                for detected, token in zip(findings[len(NON_RANDOM_STRINGS) :], tokens)
            ]
        )
        > 0.97
    )


def test_candidate_filter_matches_weighted_benjamini_hochberg(spark):
    rng = random.Random(4)
    families = [
        [random_secret(rng, "base62", rng.randint(12, 24)) for _ in range(6)]
        + NON_RANDOM_STRINGS
        for _ in range(60)
    ]
    families_df = spark.createDataFrame(
        [(list(zip(values)),) for values in families],
        "family array<struct<value: string>>",
    )
    p_values_col = F.transform("family.value", randomness.written_p_value)
    results = to_tuples(
        families_df.select(
            p_values_col,
            randomness.filter_random_candidates(F.col("family"), 0.01)["value"],
        )
    )
    for family, (p_values, discoveries) in zip(families, results):
        weights = np.log([len(value) for value in family])
        weighted_p_values = np.array(p_values) / (weights / weights.mean())
        threshold = max(
            (
                p
                for rank, p in enumerate(sorted(weighted_p_values), 1)
                if p <= 0.01 * rank / len(p_values)
            ),
            default=-1,
        )
        assert discoveries == [
            value for value, p in zip(family, weighted_p_values) if p <= threshold
        ]
    assert (
        0
        < sum(len(discoveries) for _, discoveries in results)
        < sum(p <= 0.01 for p_values, _ in results for p in p_values)
    )


def test_masking_merges_overlapping_secrets_and_preserves_other_text(spark):
    expected = {
        f"\ufeff😀 token = {'ab12' * 10}\ufeff and AKIA{'Q' * 16}": "\ufeff😀 [SECRET]\ufeff and [SECRET]",
        "password=hunter2hunter2 é": "[SECRET] é",
        "password=short": "password=short",
        "": "",
        None: None,
    }
    docs = documents(spark, list(enumerate(expected)))
    assert dict(to_tuples(docs.select("text", mask_secrets(docs["text"])))) == expected
