import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitwall.llm.fingerprints import Fingerprinter, with_fingerprints
from tests.comparison import get_physical_plan, to_tuples
from tests.llm.corpora import documents, make_edge_case_documents, random_text, words


def spark_hash(*values):
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.to_bytes(8, "little"),
            seed,
        )
    return seed


def compute_similarities(spark, fingerprinter, pairs):
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    fingerprints_df = pairs_df.select(
        *(
            fingerprinter.fingerprint(pairs_df[name]).alias(f"{name}_print")
            for name in pairs_df.columns
        )
    )
    return np.ravel(
        to_tuples(
            fingerprints_df.select(
                fingerprinter.likeness(*map(F.col, fingerprints_df.columns))
            )
        )
    )


def test_fingerprint_stores_low_bits_of_each_min_hash_when_no_bin_is_empty(spark):
    text = random_text(random.Random(1), 3000)
    word_hashes = [spark_hash(word) for word in text.split()]
    signed_order_hashes = (
        spark_hash(*word_hashes[start : start + 5]) ^ 2**63
        for start in range(len(word_hashes) - 4)
    )
    low_bits_by_bin = {
        shingle_hash >> 57: shingle_hash & 255
        for shingle_hash in sorted(signed_order_hashes, reverse=True)
    }
    expected = "".join(
        bytes(low_bits_by_bin[start + offset] for offset in (3, 2, 1, 0)).hex()
        for start in range(0, 128, 4)
    )
    assert (
        with_fingerprints(documents(spark, [(1, text)])).first()["fingerprint"]
        == expected
    )


@pytest.mark.parametrize(
    "fingerprinter", [Fingerprinter(), Fingerprinter(bins=256, bits=1)]
)
def test_jaccard_estimate_is_unbiased_even_when_most_bins_are_empty(
    spark, fingerprinter
):
    rng = random.Random(2)
    cases = [(3, 0), (3, 2), (30, 20), (400, 0), (400, 200), (400, 360)]
    pairs = []
    for size, overlap in cases:
        sequences = (words(rng, 2 * size - overlap + 4) for _ in range(60))
        pairs += [
            (" ".join(sequence[: size + 4]), " ".join(sequence[-size - 4 :]))
            for sequence in sequences
        ]
    estimates = compute_similarities(spark, fingerprinter, pairs).reshape(
        len(cases), -1
    )
    assert estimates.mean(axis=1) == pytest.approx(
        [overlap / (2 * size - overlap) for size, overlap in cases], abs=0.04
    )
    assert (
        estimates.std(axis=1).max() < 0.1
        and 0 <= estimates.min() <= estimates.max() <= 1
    )


def test_similarity_ignores_case_and_whitespace(spark):
    pairs = [
        ("Él  dijo\nhola", "él dijo HOLA"),
        (None, " "),
        ("a b", "b a"),
        ("word", ""),
    ]
    assert compute_similarities(spark, Fingerprinter(), pairs) == pytest.approx(
        [1, 1, 0, 0], abs=0.04
    )
    assert (
        spark.range(1)
        .select(Fingerprinter().likeness(F.lit(None), F.lit("0" * 256)))
        .first()[0]
        is None
    )


def test_edge_case_fingerprints_depend_only_on_text(spark):
    docs = documents(spark, make_edge_case_documents())
    rows = to_tuples(with_fingerprints(docs).select("text", "fingerprint"))
    assert len(rows) == docs.count() and len(set(rows)) == len(dict(rows))
    assert all(re.fullmatch("[0-9a-f]{256}", fingerprint) for _, fingerprint in rows)
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_plan_tokenizes_once_without_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(
        with_fingerprints(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert (
        plan.count("regexp_extract_all") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )
