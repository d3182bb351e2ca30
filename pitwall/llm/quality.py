"""Score document quality with hierarchical empirical Bayes, combining a text classifier with a site-level prior.

A classifier predicts the probability that each document is acceptable. Summed per path and per host, these
probabilities update beta priors whose means and strengths are estimated from the whole corpus. A path is shrunk
towards its host and a host towards the corpus, with more shrinkage for smaller groups. A document's prior is the
leave-one-out posterior of its site. Bayes' rule then combines it with the classifier's likelihood ratio.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitwall.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    checkpoint_rows,
    exclude_rows,
)
from pitwall.llm.document_classifier import DocumentClassifier
from pitwall.operators.joins import join_skewed
from pitwall.scratch import temporary_stages

# Site priors are clipped to [_MIN_PRIOR, 1 - _MIN_PRIOR] so that strong text evidence can always outweigh them.
_MIN_PRIOR = 0.02

# Prior strengths are pseudo-counts of documents. The maximum applies when sites differ only by sampling noise.
_LEAST_STRENGTH, _GREATEST_STRENGTH = 1.0, 1e6


def extract_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host, without `www.`, and the first directory of its path. Both are null for an invalid URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def quality_scores(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return (doc_id, n_words, ..., kept) for each row of `docs`, with three probabilities per label (1 = acceptable).

    `<label>_by_text` comes from the classifier alone, `<label>_by_site` from the other documents with the same `host`
    and `path`, and `<label>` is the posterior combining both. A row is kept if it has words and its posterior is at
    least `threshold` for every label. Null, empty and wordless texts are rejected and excluded from site statistics.

    Texts are never truncated. A null host or path is treated as a regular site. Rows with duplicate or missing ids
    are counted and scored individually. A label without training examples rejects nothing. Other columns are
    ignored, and empty input returns no rows.
    """
    with temporary_stages(docs.sparkSession):
        return checkpoint_rows(
            _compute_scores(docs, classifier, host, path, threshold).drop(*ROW_KEY),
            lasting=True,
        )


def drop_rejected(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows of `docs` that `quality_scores` rejects, along with any rows that share their id and text."""
    with temporary_stages(docs.sparkSession):
        return exclude_rows(
            docs,
            _compute_scores(docs, classifier, host, path, threshold).filter(
                ~F.col("kept")
            ),
        )


def _compute_scores(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    threshold: float,
) -> DataFrame:
    texts = select_keyed_texts(
        docs,
        F.xxhash64(host).alias("host"),
        F.xxhash64(F.xxhash64(host), path).alias("path"),
    )
    predictions = texts.withColumn("own", classifier.judge(F.col("text")))
    predictions = checkpoint_rows(
        predictions.select(*ROW_KEY, "doc_id", "host", "path", "own.*")
    )
    label_indices = range(len(classifier.labels))
    site_totals = checkpoint_rows(
        _site_totals(predictions.filter("n_words > 0"), label_indices)
    )
    moments = site_totals.agg(
        *(_anova_sums(label_index) for label_index in label_indices)
    ).first()

    score_columns, is_kept = [], F.col("n_words") > 0
    for label_index, label, base_rate in zip(
        label_indices, classifier.labels, classifier.base_rates
    ):
        log_odds = F.col("log_odds")[label_index]
        text_prob = _sigmoid(log_odds)
        prior = _site_prior(
            label_index, text_prob, *_estimate_hyperparameters(moments[label_index])
        )
        posterior = _sigmoid(log_odds - _logit(F.lit(base_rate)) + _logit(prior))
        score_columns += [
            text_prob.alias(f"{label}_by_text"),
            prior.alias(f"{label}_by_site"),
            posterior.alias(label),
        ]
        is_kept &= posterior >= threshold
    joined = join_skewed(predictions, site_totals.drop("host"), "path", "left")
    return joined.select(
        *ROW_KEY, "doc_id", "n_words", *score_columns, is_kept.alias("kept")
    )


def _site_totals(predictions: DataFrame, label_indices: range) -> DataFrame:
    """Aggregate the document count `n` and probability sums `sum_<label_index>` per path, joined with host totals."""
    sums = (
        F.sum(_sigmoid(F.col("log_odds")[label_index])).alias(f"sum_{label_index}")
        for label_index in label_indices
    )
    path_totals = checkpoint_rows(
        predictions.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("n"), *sums
        )
    )
    host_totals = path_totals.groupBy("host").agg(
        *(F.sum(name).alias(f"host_{name}") for name in path_totals.columns[2:])
    )
    return join_skewed(path_totals, host_totals, "host")


def _anova_sums(label_index: int) -> Column:
    """Aggregate the sums over all paths that are needed for a nested analysis of variance (ANOVA)."""
    n, host_n = F.col("n"), F.col("host_n")
    path_sum = F.col(f"sum_{label_index}")
    host_sum = F.col(f"host_sum_{label_index}")
    terms = {
        "documents": n,
        "good": path_sum,
        "paths": F.lit(1.0),
        "hosts": n / host_n,
        "path_squares": path_sum * path_sum / n,
        "host_squares": path_sum * host_sum / host_n,
        "path_sizes": n * n,
        "host_sizes": n * host_n,
        "path_sizes_in_hosts": n * n / host_n,
    }
    return F.struct(*(F.sum(term).alias(name) for name, term in terms.items()))


def _estimate_hyperparameters(sums: Row) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths by the method of moments."""
    if not (n_docs := sums.documents):
        return 0.5, _GREATEST_STRENGTH, _GREATEST_STRENGTH
    mean = sums.good / n_docs
    noise_variance = mean * (1 - mean)

    def estimate_variance(excess: float, weight: float) -> float:
        return max(excess / weight, 0) if weight > 0.5 else 0

    def estimate_strength(variance: float) -> float:
        return (
            min(max(noise_variance / variance - 1, _LEAST_STRENGTH), _GREATEST_STRENGTH)
            if variance
            else _GREATEST_STRENGTH
        )

    within_host_excess = (
        sums.path_squares
        - sums.host_squares
        - (sums.paths - sums.hosts) * noise_variance
    )
    path_variance = estimate_variance(
        within_host_excess, n_docs - sums.path_sizes_in_hosts
    )
    between_host_excess = (
        sums.host_squares - sums.good * mean - (sums.hosts - 1) * noise_variance
    )
    path_contribution = (
        sums.path_sizes_in_hosts - sums.path_sizes / n_docs
    ) * path_variance
    host_variance = estimate_variance(
        between_host_excess - path_contribution, n_docs - sums.host_sizes / n_docs
    )
    return mean, estimate_strength(host_variance), estimate_strength(path_variance)


def _site_prior(
    label_index: int,
    text_prob: Column,
    mean: float,
    host_strength: float,
    path_strength: float,
) -> Column:
    doc_weight = (F.col("n_words") > 0).cast("double")

    def shrink_to_parent(
        column_prefix: str, parent_mean: Column, strength: float
    ) -> Column:
        leave_one_out_count = F.coalesce(f"{column_prefix}n", F.lit(0.0)) - doc_weight
        leave_one_out_sum = (
            F.coalesce(f"{column_prefix}sum_{label_index}", F.lit(0.0))
            - doc_weight * text_prob
        )
        return (strength * parent_mean + leave_one_out_sum) / (
            strength + leave_one_out_count
        )

    prior = shrink_to_parent(
        "", shrink_to_parent("host_", F.lit(mean), host_strength), path_strength
    )
    return F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(prob: Column) -> Column:
    return F.log(prob / (1 - prob))
