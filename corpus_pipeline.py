"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, mask and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables. All but the last
preserve the columns of `docs`, regardless of their names. Any column may be null, texts may be empty or very long,
ids and rows may be duplicated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import bpe
from pitwall.llm.corpus import load_documents, load_table, checkpoint_rows
from pitwall.llm.decontamination import drop_contaminated
from pitwall.llm.near_duplicates import drop_near_duplicates
from pitwall.llm.quality import drop_rejected
from pitwall.llm.queries import WORD_BPE_FILE, fit_quality_classifier, tokenizer_path
from pitwall.llm.secret_scan import mask_secrets
from pitwall.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic, and those with no words, including null texts."""
    return drop_rejected(
        docs, fit_quality_classifier(docs, sf_dir), docs["source"], docs["lang"]
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars`. No rows are dropped; null texts keep their original count."""
    masked_df = docs.withColumn("text", mask_secrets(docs["text"]))
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length(masked_df["text"]), masked_df["n_chars"])
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, lang, source, n_tokens, token_ids, decoded) per row. Null and empty texts have no tokens."""
    encoded_df = bpe.round_trip(
        docs, bpe.BytePairTokenizer(tokenizer_path(WORD_BPE_FILE))
    )
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "decoded"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_credentials),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing to Parquet after each stage."""
    docs = load_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = checkpoint_rows(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run_pipeline(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
