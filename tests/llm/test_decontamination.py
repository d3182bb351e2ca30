import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq

from pitwall.llm import queries
from pitwall.llm.decontamination import detect_contamination, drop_contaminated
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    random_text,
    load_sample_documents,
    words,
)


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = split(text)
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index[item_words[start : start + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        doc_words, hit_positions, item_ids = split(text), set(), set()
        for start, end in (
            (start, start + length)
            for length in lengths
            for start in range(len(doc_words) - length + 1)
        ):
            if doc_words[start:end] in ngram_index:
                hit_positions.update(range(start, end))
                item_ids |= ngram_index[doc_words[start:end]] - {None}
        yield doc_id, len(doc_words), len(hit_positions), tuple(sorted(item_ids)), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(doc_words)


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def collect_contamination_report(spark, rows, items):
    report = detect_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    return to_multiset(
        [
            (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
            for row in report
        ]
    )


def test_matches_brute_force_on_partial_short_and_overlapping_items_and_edge_cases(
    spark, as_if_large
):
    rng = random.Random(1)
    long_item = words(rng, 40)
    items = [
        " ".join(long_item),
        " ".join(long_item[20:] + words(rng, 5)),
        "la " * 20,
        "Short, item 7",
        "solo",
    ]
    items += [
        "one two three four five six",
        "",
        "?!",
        None,
        "never seen in any of the documents",
    ]
    items = [*enumerate(items, 8), (8, items[0]), (None, "without an id")]
    texts = [
        " ".join(long_item[start:end])
        for start, end in ((0, 40), (3, 15), (3, 16), (27, 40), (28, 40))
    ]
    texts += [
        f"{random_text(rng, filler_count)} {' '.join(long_item[:13])}"
        for filler_count in (247, 248)
    ]
    texts += [
        "-_\n".join(long_item[5:20]) + "; " + " ".join(long_item[5:20]),
        " ".join(long_item).upper(),
    ]
    texts += [
        "LA " * 30,
        "la " * 12,
        "a SHORT item (7)",
        "short item",
        "Solo solo soloé",
        "it is without an id",
    ]
    texts += [
        "zero one two three four five six",
        "two three four five six",
        "one two three four five",
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_documents(),
        (None, "solo"),
        (0, texts[0]),
        (1, "solo"),
    ]
    assert collect_contamination_report(spark, rows, items) == to_multiset(
        list(brute_force_contamination(rows, items))
    )


def test_query_matches_brute_force(spark, sample_dir):
    items = to_tuples(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force_contamination(
            load_sample_documents(sample_dir), items
        )
    ]
    assert to_multiset(
        queries.benchmark_contamination(spark, sample_dir)
    ) == to_multiset(expected)
    assert any(row[-1] for row in expected)


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    docs = documents(
        spark,
        [(1, "the answer"), (1, "a question"), (None, "The answer!"), (None, None)],
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, "the answer")]))
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset([(1, "a question"), (None, None)])


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_contamination_report(spark, [(1, "two words")], []) == to_multiset(
        [(1, 2, 0, (), False)]
    )
    assert not collect_contamination_report(spark, [], [(1, "two words")])
