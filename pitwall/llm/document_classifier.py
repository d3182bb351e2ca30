"""Logistic regression document classifiers using character distribution, word repetition and term features.

A term is a word or its stem, so the model generalizes across inflected forms in any language that inflects with
suffixes. Term frequencies are normalized by document length, so one occurrence in a long text has little weight.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import (
    value_counts_per_row,
    flatten_bytes,
    to_list_array,
    owners,
    row_sums,
    run_start_mask,
    sliced_udf,
    to_struct_array,
)
from pitwall.llm.corpus import checkpoint_rows, text_or_empty
from pitwall.llm.words import PUNCTUATION_TRANSLATION, Words
from pitwall.operators.sizing import repartition_if_small
from pitwall.scratch import temporary_stages

# Maximum number of labeled training documents. Their features, not their texts, are collected to the driver.
SAMPLE_SIZE = 10_000

# The fraction of a text's bytes in each character class is a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
# Four word-level features follow: the fractions of distinct, consecutively repeated and short words, and 1 / n_words.
_NUM_SURFACE_FEATURES = len(_CHARACTER_CLASSES) + 4
_SHORT_WORD_BYTES = 3

_LONGEST_ENDING_BYTES, _SHORTEST_STEM_BYTES = 5, 4

# Term weights saturate as in BM25. A weight of 0.5 takes one occurrence, plus one per this many words of text.
_WORDS_PER_MENTION = 100

# A term is selected if its chi-squared score for a label exceeds what is expected by chance among a million terms.
_TERMS_PER_LABEL = 256
_MIN_CHI_SQUARED = 30
_MIN_DOCUMENT_FREQUENCY = 4

_RIDGE_PENALTY = 0.01
_MAX_NEWTON_STEPS = 50

# A text has several times as many terms as words, so use smaller batch slices than other UDFs do.
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class DocumentClassifier:
    """A fitted model. `weights` has a column per label and rows for the intercept, surface features and terms."""

    labels: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    base_rates: list[float]

    def judge(self, text: Column) -> Column:
        """Score the full text and return (n_words, log_odds), with one log-odds value per label."""
        return sliced_udf(
            self._judge,
            "struct<n_words: bigint, log_odds: array<double>>",
            _SLICE_BYTES,
        )(text)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, PUNCTUATION_TRANSLATION)
        log_odds = _extract_features(texts, words, self.vocabulary) @ self.weights
        return to_struct_array(
            n_words=words.counts, log_odds=_matrix_to_list_array(log_odds)
        )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DocumentClassifier:
    """Fit a model for each column of `labels` except `doc_id`, on up to `sample_size` rows sampled by hash.

    A label is 0, 1 or null (unknown). Labels with the same `doc_id` are averaged.
    """
    label_names = labels.drop("doc_id").columns
    targets = [f"label_{i}" for i in range(len(label_names))]
    labels = labels.select(
        "doc_id", *(labels[name].cast("double") for name in label_names)
    ).toDF("doc_id", *targets)
    with temporary_stages(docs.sparkSession):
        examples = _sample_examples(docs, labels, targets, sample_size)
        selected_terms = _select_terms(examples, targets)
        vocabulary = np.array(sorted(set().union(*selected_terms.values())), np.int64)
        features, label_table = _collect_training_set(examples, vocabulary)
    weights = np.zeros((features.shape[1], len(targets)))
    base_rates = []
    for i, target in enumerate(targets):
        y = label_table[target].to_numpy()
        is_labeled = ~np.isnan(y)
        feature_mask = np.array(
            [True] * (1 + _NUM_SURFACE_FEATURES)
            + [term in selected_terms[target] for term in vocabulary]
        )
        weights[feature_mask, i] = _fit_logistic_regression(
            features[np.ix_(is_labeled, feature_mask)], y[is_labeled]
        )
        base_rates.append(float((y[is_labeled].sum() + 0.5) / (is_labeled.sum() + 1)))
    return DocumentClassifier(label_names, vocabulary, weights, base_rates)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, targets: list[str], sample_size: int
) -> DataFrame:
    """Sample (doc_id, text, label_0, ...) rows with at least one word, deduplicated by minimum shingle hash."""
    valid_labels = labels.dropna(subset="doc_id").dropna("all", subset=targets)
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), *targets).limit(sample_size)
    labeled = docs.select("doc_id", text_or_empty(docs).alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    labeled = labeled.groupBy("doc_id").agg(
        F.max("text").alias("text"), *(F.avg(c).alias(c) for c in targets)
    )
    examples = repartition_if_small(checkpoint_rows(labeled), "doc_id")

    def hash_shingles(texts: pa.Array) -> pa.ListArray:
        hashes, offsets = Words.of(texts, PUNCTUATION_TRANSLATION).shingles(5)
        return to_list_array(hashes.view(np.int64), offsets)

    min_hashes = examples.select(
        "doc_id",
        F.array_min(sliced_udf(hash_shingles, "array<bigint>")("text")).alias("least"),
    )
    deduplicated = checkpoint_rows(
        min_hashes.groupBy("least").agg(F.min("doc_id").alias("doc_id"))
    ).dropna(subset="least")
    return examples.join(F.broadcast(deduplicated), "doc_id", "left_semi")


def _select_terms(examples: DataFrame, targets: list[str]) -> dict[str, set[int]]:
    """Return the hashes of the terms whose weights correlate most with each label, by chi-squared score."""

    def compute_term_weights(texts: pa.Array) -> pa.ListArray:
        hashes, weights, offsets = _weighted_terms(
            Words.of(texts, PUNCTUATION_TRANSLATION)
        )
        return to_list_array(to_struct_array(term=hashes, weight=weights), offsets)

    def aggregate_stats(target: str) -> Column:
        weight = F.when(F.col(target).isNotNull(), F.col("weight"))
        exprs = {
            "weights": weight,
            "squares": weight * weight,
            "products": weight * F.col(target),
        }
        return F.struct(
            *(F.sum(expr).alias(name) for name, expr in exprs.items())
        ).alias(target)

    label_stats = examples.agg(
        *(F.struct(F.count(c), F.avg(c)).alias(c) for c in targets)
    ).first()
    term_weights = sliced_udf(
        compute_term_weights,
        "array<struct<term: bigint, weight: double>>",
        _SLICE_BYTES,
    )("text")
    term_stats = examples.select(F.inline(term_weights), *targets).groupBy("term")
    term_stats = term_stats.agg(
        F.count("*").alias("holders"), *map(aggregate_stats, targets)
    )
    term_stats = checkpoint_rows(
        term_stats.filter(F.col("holders") >= _MIN_DOCUMENT_FREQUENCY)
    )
    terms = {target: set() for target in targets}
    for target, (n_labeled, base_rate) in zip(targets, label_stats):
        if n_labeled:
            weights, squares, products = (
                F.col(target)[name] for name in ("weights", "squares", "products")
            )
            centered_products = products - weights * base_rate
            centered_squares = squares - weights * weights / n_labeled
            chi_squared = F.try_divide(
                centered_products * centered_products,
                centered_squares * base_rate * (1 - base_rate),
            )
            ranked_terms = term_stats.filter(chi_squared >= _MIN_CHI_SQUARED).orderBy(
                chi_squared.desc(), "term"
            )
            terms[target].update(
                row["term"] for row in ranked_terms.limit(_TERMS_PER_LABEL).collect()
            )
    return terms


def _collect_training_set(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    """Collect the feature matrix and label table, sorted by `doc_id`. Only nonzero features are sent to the driver."""

    def extract_sparse_features(texts: pa.Array) -> pa.ListArray:
        matrix = _extract_features(
            texts, Words.of(texts, PUNCTUATION_TRANSLATION), vocabulary
        )
        rows, columns = matrix.nonzero()
        return to_list_array(
            to_struct_array(column=columns, value=matrix[rows, columns]),
            np.searchsorted(rows, range(len(texts) + 1)),
        )

    sparse_features = sliced_udf(
        extract_sparse_features,
        "array<struct<column: bigint, value: double>>",
        _SLICE_BYTES,
    )("text")
    table = (
        examples.withColumn("cells", sparse_features)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    cells = table["cells"].combine_chunks()
    features = np.zeros((len(table), 1 + _NUM_SURFACE_FEATURES + len(vocabulary)))
    columns, values = (field.to_numpy() for field in cells.flatten().flatten())
    features[cells.value_parent_indices().to_numpy(), columns] = values
    return features, table


def _extract_features(
    texts: pa.Array, words: Words, vocabulary: np.ndarray
) -> np.ndarray:
    term_features = np.zeros((len(texts), len(vocabulary)))
    if len(vocabulary):
        hashes, weights, offsets = _weighted_terms(words)
        vocab_indices = np.minimum(
            np.searchsorted(vocabulary, hashes), len(vocabulary) - 1
        )
        matches = np.flatnonzero(vocabulary[vocab_indices] == hashes)
        term_features[owners(offsets)[matches], vocab_indices[matches]] = weights[
            matches
        ]
    return np.hstack(
        [np.ones((len(texts), 1)), _surface_features(texts, words), term_features]
    )


def _surface_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute each text's surface features. A square-root transform gives small ratios more influence."""
    data, offsets = flatten_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets.tolist())
        ]
    )
    class_counts = [
        byte_counts[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    ]

    *_, distinct_offsets = value_counts_per_row(words.hashes, words.bounds)
    is_repeat = ~run_start_mask(words.hashes) & ~run_start_mask(owners(words.bounds))
    is_short = words.ends - words.starts <= _SHORT_WORD_BYTES
    word_stats = [
        np.diff(distinct_offsets),
        row_sums(is_repeat, words.bounds),
        row_sums(is_short, words.bounds),
        1,
    ]

    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(words.counts, 1)
    ratios = [
        *(count / n_bytes for count in class_counts),
        *(count / n_words for count in word_stats),
    ]
    return np.sqrt(np.column_stack(ratios))


def _weighted_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms, their weights in [0, 1], and the row offsets.

    Weights are rounded to multiples of 1/256 so they sum exactly, making term selection independent of partitioning.
    """
    hashes, offsets = words.with_stems(_LONGEST_ENDING_BYTES, _SHORTEST_STEM_BYTES)
    terms, term_counts, offsets = value_counts_per_row(hashes.view(np.int64), offsets)
    half_saturation = np.repeat(1 + words.counts / _WORDS_PER_MENTION, np.diff(offsets))
    return (
        terms,
        np.rint(256 * term_counts / (term_counts + half_saturation)) / 256,
        offsets,
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _fit_logistic_regression(features: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit L2-regularized weights using Newton's method, halving any step that would increase the loss."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds) - y * log_odds
        ).sum() + _RIDGE_PENALTY / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (y - probs) - _RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
