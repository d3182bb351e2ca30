"""Predict a finding's severity from its rule and message text."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.severity import DEFAULT_THRESHOLD, severity_with_rank
from pitwall.models.holdout import held_out, is_training_row
from pitwall.scratch import materialize
from pitwall.sources.reports import explode_findings, parse_report_files

# Terms are hashed into this many features, so the model's size doesn't grow with the vocabulary.
FEATURE_COUNT = 2**14


def predict_severities(
    files: DataFrame, seed: int = 0, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Return the highest reported and the predicted severity for each distinct (rule_id, message) in report `files`.

    If there are no ranked findings to train on, conservatively fall back to the quality gate's default threshold.
    """
    findings = materialize(
        explode_findings(parse_report_files(files))
        .groupBy("rule_id", "message")
        .agg(F.max("severity_rank").alias("label"))
        .withColumn("held_out", held_out("label", "rule_id", "message", seed=seed))
    )
    # Keep only alphabetic tokens. Identifiers and numbers are specific to one codebase and don't generalise.
    tokenizer = RegexTokenizer(
        inputCol="message", outputCol="words", pattern=r"(?U)\b\p{L}++\b", gaps=False
    )
    rule_term = F.concat(F.lit("rule "), "rule_id")
    terms_df = tokenizer.transform(findings).withColumn(
        "terms", F.array_append("words", rule_term)
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=feature_count, binary=True
    )
    features_df = hasher.transform(terms_df)

    train_df = features_df.filter(is_training_row("label"))
    if train_df.isEmpty():
        predicted = F.lit(DEFAULT_THRESHOLD)
    else:
        classifier = LogisticRegression(
            family="multinomial", regParam=1e-2, maxIter=25, tol=1e-4
        )
        features_df = classifier.fit(train_df).transform(features_df)
        predicted = severity_with_rank(F.col("prediction").cast("int"))
    severity = severity_with_rank(F.col("label")).alias("severity")
    return features_df.select(
        "rule_id",
        "message",
        severity,
        "held_out",
        predicted.alias("predicted_severity"),
    )
