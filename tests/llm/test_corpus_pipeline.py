"""Tests for the corpus pipeline. All documents are synthetic, including their insults and credentials."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm.corpus import checkpoint_rows
from tests.llm.corpora import documents, make_edge_case_documents, random_text

RNG = random.Random(1)
CLEAN_TEXTS = [random_text(RNG, 60) for _ in range(80)]
BENCHMARK_ITEM = random_text(RNG, 20)
LOW_QUALITY_TEXTS = [random_text(RNG, 60).replace(" ", "### ") for _ in range(30)]
TOXIC_TEXTS = [
    f"{random_text(RNG, 30)} nincompoop {random_text(RNG, 30)}" for _ in range(30)
]
INJECTED_DOCUMENTS = {
    200: random_text(RNG, 60).replace(" ", "### "),
    201: f"{random_text(RNG, 60)} nincompoop",
    202: CLEAN_TEXTS[3],
    203: f"{CLEAN_TEXTS[4]} more",
    204: f"{random_text(RNG, 60)} {BENCHMARK_ITEM}",
    205: f"{random_text(RNG, 200)} password=hunter2hunter2",
}


def make_corpus_df(spark, rows):
    docs = documents(spark, rows)
    return docs.withColumns(
        {
            "lang": F.when(docs["doc_id"] % 2 == 0, "en"),
            "source": F.when(docs["doc_id"] % 3 > 0, "web"),
            "n_chars": F.length("text").cast("bigint"),
        }
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    label_pairs = (
        [(1, 0)] * len(CLEAN_TEXTS)
        + [(0, 0)] * len(LOW_QUALITY_TEXTS)
        + [(1, 1)] * len(TOXIC_TEXTS)
    )
    labels = [(doc_id, *label_pair) for doc_id, label_pair in enumerate(label_pairs)]
    tables = {
        "documents": make_corpus_df(
            spark,
            [
                *enumerate(CLEAN_TEXTS + LOW_QUALITY_TEXTS + TOXIC_TEXTS),
                *INJECTED_DOCUMENTS.items(),
            ],
        ),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_handles_injected_cases_and_encodes_all_clean_documents(
    spark, data_dir
):
    encoded = {
        row.doc_id: row
        for row in corpus_pipeline.run_pipeline(spark, data_dir).collect()
    }
    assert sorted(encoded) == [*range(len(CLEAN_TEXTS)), 205]
    assert (
        encoded[205].decoded.endswith("[</w> secret</w> ]</w>")
        and "hunter" not in encoded[205].decoded
    )
    assert all(row.n_tokens == len(row.token_ids) > 60 for row in encoded.values())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    docs = make_corpus_df(spark, make_edge_case_documents())
    result_df = checkpoint_rows(stage(spark, docs, data_dir))
    dropped_counts = {"quality": 6, "near_duplicates": 4}
    assert result_df.count() == docs.count() - dropped_counts.get(name, 0)
    assert name == "bpe" or result_df.dtypes == docs.dtypes
    assert stage(spark, make_corpus_df(spark, []), data_dir).isEmpty()


def test_invalid_utf8_is_masked_and_encoded_with_replacement_characters(
    spark, data_dir
):
    # The invalid byte is deliberate and simulates corrupt input.
    docs = make_corpus_df(spark, [(1, "")]).withColumn(
        "text", F.lit(b"\xc3 token=abcd1234").cast("string")
    )
    assert (
        corpus_pipeline.mask_credentials(spark, docs, data_dir).first().text
        == "\N{REPLACEMENT CHARACTER} [SECRET]"
    )
    assert (
        "token</w>" in corpus_pipeline.tokenize(spark, docs, data_dir).first().decoded
    )


def test_masking_updates_character_count(spark, data_dir):
    masked = corpus_pipeline.mask_credentials(
        spark, make_corpus_df(spark, [(1, "é token: abcd1234")]), data_dir
    ).first()
    assert (masked.text, masked.n_chars) == ("é [SECRET]", 10)
