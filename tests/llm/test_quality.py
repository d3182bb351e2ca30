import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitwall.llm.corpus import load_table
from pitwall.llm.document_classifier import fit_classifier
from pitwall.llm.quality import drop_rejected, quality_scores, extract_site
from pitwall.llm.words import PUNCTUATION_TRANSLATION, Words
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import documents, make_edge_case_documents, random_text


def random_spam(rng):
    """Generate synthetic spam text."""
    return random_text(rng, 40).upper().replace(" ", "$$$ ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    """Classifier trained on prose (positive), spam (negative) and lists of numbers (labels split evenly)."""
    rng = random.Random(1)
    texts = [random_text(rng, 40) for _ in range(60)] + [
        random_spam(rng) for _ in range(60)
    ]
    texts += [
        " ".join(str(10_000 + 40 * row + i) for i in range(40)) for row in range(60)
    ]
    labels = [
        *enumerate([1] * 60 + [0] * 60 + [0, 1] * 30),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return fit_classifier(
        documents(spark, [*enumerate(texts), *make_edge_case_documents()]),
        make_labels_df(spark, labels),
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    docs = load_table(spark, sample_dir, "documents")
    labels = load_table(spark, sample_dir, "labels")
    labels = labels.select("doc_id", "quality", (1 - labels["toxic"]).alias("civil"))
    model = fit_classifier(docs, labels.filter("doc_id % 4 != 0"))
    kept_by_id = dict(
        to_tuples(
            quality_scores(docs, model, docs["source"], docs["lang"]).select(
                "doc_id", "kept"
            )
        )
    )
    held_out = to_tuples(labels.filter("doc_id % 4 = 0"))
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, quality, civil in held_out
                if quality and civil
            ]
        )
        >= 0.97
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality, _ in held_out if not quality])
        <= 0.1
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, _, civil in held_out if not civil])
        <= 0.25
    )


@pytest.fixture(scope="module")
def insult_classifier(spark):
    """Classifier trained on a synthetic insult that has a different suffix in each text that contains it."""
    rng = random.Random(4)
    texts = [random_text(rng, rng.randint(40, 2000)) for _ in range(160)]
    texts[:40] = [
        text + f" grumbl{i}" * (2 + text.count(" ") // 50)
        for i, text in enumerate(texts[:40])
    ]
    labels = make_labels_df(spark, [*enumerate([0] * 40 + [1] * 120)])
    return fit_classifier(documents(spark, [*enumerate(texts)]), labels)


@pytest.mark.parametrize(
    ("word_count", "addition", "is_kept"),
    [
        (100, "grumblers grumbling GRUMBLÉE grumbl", False),
        (1500, "grumbles " * 30, False),
        (1500, "grumbles", True),
        (100, "grumblestonewall " * 4, True),
    ],
    ids=[
        "unseen endings",
        "dense use",
        "one mention in a long text",
        "another word with the same start",
    ],
)
def test_terms_are_matched_by_stem_and_weighted_by_density(
    spark, insult_classifier, word_count, addition, is_kept
):
    docs = documents(
        spark, [(1, f"{random_text(random.Random(5), word_count)} {addition}")]
    )
    (log_odds,) = docs.select(insult_classifier.judge(docs["text"])).first()[0].log_odds
    assert (log_odds > 0) == is_kept


def test_stem_hashes_match_equivalent_word_hashes():
    texts = ["Cat horse", None, "extraordinarily"]
    expanded_texts = [
        "cat hors horse",
        "",
        " ".join("extraordinarily"[:length] for length in range(10, 16)),
    ]
    hashes, bounds = Words.of(pa.array(texts), PUNCTUATION_TRANSLATION).with_stems(
        longest_ending=5, shortest_stem=4
    )
    expected = Words.of(pa.array(expanded_texts), PUNCTUATION_TRANSLATION)
    assert (hashes.tolist(), bounds.tolist()) == (
        expected.hashes.tolist(),
        expected.bounds.tolist(),
    )


def test_site_prior_resolves_ambiguous_texts_and_is_weighted_by_document_count(
    spark, classifier
):
    rng = random.Random(2)
    ambiguous_text = " ".join(str(70_000 + i) for i in range(40))
    site_counts = {
        "good.example/a": (80, 0),
        "spam.example/a": (0, 80),
        "new.example/a": (0, 1),
        "empty.example/a": (0, 0),
    }
    site_counts |= {
        "mixed.example/articles": (40, 0),
        "mixed.example/forum": (0, 40),
        "spam.example/new": (0, 0),
    }
    rows = [(i, ambiguous_text, site) for i, site in enumerate(site_counts)]
    rows += [
        (100, random_text(rng, 40), "spam.example/a"),
        (101, random_spam(rng), "good.example/a"),
    ]
    for site, (good, bad) in site_counts.items():
        rows += [
            (None, random_text(rng, 40) if i < good else random_spam(rng), site)
            for i in range(good + bad)
        ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, site string")
    scores = quality_scores(
        docs, classifier, *extract_site(F.format_string("https://www.%s/page", "site"))
    )
    scores_by_id = {row.doc_id: row for row in scores.collect()}
    good, spam, new, unseen, articles, forum, new_spam_path = (
        scores_by_id[i] for i in range(len(site_counts))
    )

    assert good.quality_by_text == pytest.approx(0.5, abs=0.05)
    assert [row.kept for row in (good, spam, articles, forum, new_spam_path)] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert (
        spam.quality_by_site
        < new.quality_by_site
        < unseen.quality_by_site
        == pytest.approx(0.5, abs=0.03)
    )
    assert scores_by_id[100].kept and not scores_by_id[101].kept


def test_sites_differing_only_by_sampling_noise_use_corpus_prior(
    spark, classifier, as_if_large
):
    rng = random.Random(3)
    docs = documents(
        spark,
        [(i, random_text(rng, 40) if i % 4 else random_spam(rng)) for i in range(400)],
    )
    priors = quality_scores(
        docs, classifier, docs["doc_id"] % 7, docs["doc_id"] % 3
    ).select("quality_by_site")
    assert np.allclose(to_tuples(priors), 0.75, atol=0.01)


def test_scores_all_edge_cases_and_rejects_documents_without_words(spark, classifier):
    rows = make_edge_case_documents()
    docs = documents(spark, rows)
    null_site = F.lit(None).cast("string")
    scores = quality_scores(docs, classifier, null_site, null_site).collect()
    assert to_multiset([(row.doc_id,) for row in scores]) == to_multiset(
        [(doc_id,) for doc_id, _ in rows]
    )
    assert all(
        0 <= row.quality <= 1 and (row.n_words > 0 or not row.kept) for row in scores
    )
    assert all(row.kept for row in scores if row.n_words > 50)
    filtered_df = drop_rejected(docs, classifier, null_site, null_site)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [(row.doc_id,) for row in scores if row.kept]
    )


def test_untrained_model_rejects_nothing_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, [(1, "some words"), (2, "$$$ MORE")])
    empty_df = documents(spark, [])
    untrained = fit_classifier(docs, make_labels_df(spark, []))
    assert to_tuples(
        quality_scores(docs, untrained, docs["host"], docs["path"]).select("kept")
    ) == [(True,), (True,)]
    assert quality_scores(
        empty_df, untrained, empty_df["host"], empty_df["path"]
    ).isEmpty()
