"""Predefined queries that run the corpus operators on a directory with `documents`, `labels` and `benchmark` tables.

Large outputs, such as token ids and cleaned texts, are reported as SHA-256 digests so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import bpe, personal_data, secret_scan
from pitwall.llm.corpus import load_documents, load_table
from pitwall.llm.decontamination import detect_contamination
from pitwall.llm.document_classifier import DocumentClassifier, fit_classifier
from pitwall.llm.near_duplicates import near_duplicate_groups
from pitwall.llm.quality import quality_scores
from pitwall.llm.repeated_passages import remove_repeated_passages
from pitwall.llm.sharding import ShardTable, assign_shards
from pitwall.llm.spans import covered_length
from pitwall.llm.token_counts import UnigramModel, with_token_counts

SHARD_COUNT = 256
WORD_BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {filename}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> DocumentClassifier:
    """Fit a classifier on two targets from the `labels` table: `quality` and `civil` (the inverse of `toxic`)."""
    labels = load_table(docs.sparkSession, data_dir, "labels")
    return fit_classifier(
        docs, labels.select("doc_id", "quality", (1 - labels["toxic"]).alias("civil"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return near_duplicate_groups(load_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and civility, using `source` as the host and `lang` as the path."""
    docs = load_documents(spark, data_dir)
    return quality_scores(
        docs, fit_quality_classifier(docs, data_dir), docs["source"], docs["lang"]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicated text is removed from each document, with a digest of the remaining bytes."""
    return remove_repeated_passages(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        covered_length(F.col("removed")).alias("n_removed"),
        _array_length(F.col("removed")).alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matched items."""
    return detect_contamination(
        load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length(F.col("item_ids")).alias("n_items"),
        _sha256(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its assigned slot and shard."""
    return assign_shards(
        load_documents(spark, data_dir), ShardTable(range(SHARD_COUNT))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.BytePairTokenizer(tokenizer_path(WORD_BPE_FILE, tokenizer_dir))
    return bpe.round_trip(load_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        _array_length(F.col("token_ids")).alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and in tokens."""
    model = UnigramModel.from_sentencepiece(
        tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    return with_token_counts(load_documents(spark, data_dir), model).select(
        "doc_id", n_bytes, "n_tokens"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    scanned_docs = secret_scan.with_secrets(load_documents(spark, data_dir))
    return _span_report(scanned_docs, scanned_docs["secrets"], secret_scan.SHAPED_KINDS)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data detected in each document."""
    scanned_docs = personal_data.with_personal_data(load_documents(spark, data_dir))
    return _span_report(
        scanned_docs, scanned_docs["personal_data"], personal_data.PATTERN_KINDS
    )


def _span_report(
    docs: DataFrame, spans: Column, pattern_kinds: tuple[str, ...]
) -> DataFrame:
    """Report counts and a digest of the pattern-based findings, plus all findings formatted as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return docs.select(
        "doc_id",
        *(
            _array_length(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        _sha256(format_spans(filter_by_kind(*pattern_kinds))).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def _array_length(array: Column) -> Column:
    return F.size(array).cast("bigint")


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)
