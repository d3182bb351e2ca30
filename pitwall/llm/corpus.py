"""Load corpus tables, build row keys and checkpoint intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.sizing import repartition_if_small
from pitwall.scratch import materialize
from pitwall.session import session_settings
from pitwall.sources.snapshot import table_path

# Join key for matching results back to their rows. Includes a text hash because ids may be null or duplicated.
ROW_KEY = ["id_key", "text_key"]

# Sentinel that makes rows with a null id sort last.
_MISSING_ID = 2**63 - 1

_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
    "spark.sql.parquet.compression.codec": "zstd",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load_table(spark, data_dir, "documents"), "doc_id")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"], F.lit(""))


def row_key(docs: DataFrame) -> list[Column]:
    """Return the `ROW_KEY` columns, which are never null."""
    return [expr.alias(name) for name, expr in zip(ROW_KEY, _key_parts(docs))]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only (id_key, text_key, doc_id, text) and `extra_cols` from `docs`."""
    return docs.select(
        *row_key(docs),
        docs["doc_id"].cast("bigint"),
        text_or_empty(docs).alias("text"),
        *extra_cols
    )


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_df` on `ROW_KEY`."""
    keys_df = checkpoint_rows(excluded_df.select(*ROW_KEY).distinct(), lasting=True)
    return docs.join(
        keys_df,
        [expr == keys_df[name] for name, expr in zip(ROW_KEY, _key_parts(docs))],
        "left_anti",
    )


def checkpoint_rows(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and clean up the shuffle files used to compute it."""
    with session_settings(df.sparkSession, _CHECKPOINT_SETTINGS):
        return materialize(df, lasting)


def _key_parts(docs: DataFrame) -> tuple[Column, Column]:
    return F.coalesce(docs["doc_id"].cast("bigint"), F.lit(_MISSING_ID)), F.xxhash64(
        text_or_empty(docs)
    )
