"""Small synthetic corpora for testing the corpus operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id_key text_key row node group token words count kept sketch scan own content spans removed n_words n_shingles "
    "host path slot shard fingerprint secrets personal_data token_ids decoded n_tokens quality x odd.name"
).split()

Document = tuple[int | None, str | None]


def documents(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with an extra column for each name in `CONFLICTING_COLUMN_NAMES`."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )
    return docs.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def load_sample_documents(sample_dir: str) -> list[Document]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def words(rng: random.Random, count: int) -> list[str]:
    syllables = "an be ci do el fu ga hi jo ku la me ñi ö pa qui re so tu é".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def make_edge_case_documents(first_id: int = 10_000) -> list[Document]:
    """Build documents with null, empty, blank and very long texts, duplicate rows, and duplicate, null and extreme IDs."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 70)
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "\x00",
        "😀 \u00a0 \ufeff中文",
        random_text(rng, 40_000),
        "z" * 70_000,
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 100, duplicate_text)] * 3,
        *((first_id + 101, random_text(rng, 60)) for _ in range(2)),
        *((None, text) for text in (random_text(rng, 60), duplicate_text, None)),
        *((boundary_id, random_text(rng, 9)) for boundary_id in (-(2**63), 2**63 - 1)),
    ]
