"""Benchmark contamination detection using a prefix-filtered set join (Xiao, Wang, Lin and Yu, WWW 2008).

Each window of a benchmark item is a set of shingles, ordered by corpus frequency. A document that contains the window
contains all of its shingles, so the prefix only needs the rarest one. That token is the join key between documents
and windows. Its offset in the window determines where the window would start in the document. Out-of-bounds
candidates are dropped, and the rest are verified word by word.

Texts are read twice and never shuffled, and the benchmark can be any size. Bounded-size Bloom filters discard
irrelevant shingles within each task, before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import spans
from pitwall.llm.arrays import (
    to_byte_strings,
    to_list_array,
    sliced_udf,
    to_struct_array,
)
from pitwall.llm.bloom import BloomFilter
from pitwall.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    checkpoint_rows,
    exclude_rows,
)
from pitwall.llm.expressions import let
from pitwall.llm.words import PUNCTUATION_TRANSLATION, Words
from pitwall.operators.joins import join_skewed
from pitwall.scratch import temporary_stages

_SHINGLE_WORDS = 5
_SCAN_SCHEMA = "struct<n_words: bigint, sightings: array<struct<token: bigint, position: bigint, context: binary>>>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark windows cover at least one word and at least `percent`% of its words.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Words are runs of
    digits, letters and non-ASCII characters, with A-Z lowercased.
    """

    window_words: int = 13
    percent: int = 5


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return (doc_id, n_words, hit_spans, n_hit, item_ids, contaminated) for every row of `docs`.

    `benchmark` has columns (item_id, text). `hit_spans` holds the merged word spans covered by matching windows, and
    `item_ids` the sorted, distinct ids of the items those windows belong to.

    In both tables, null or empty texts have no words, long texts are not truncated, and other columns are ignored.
    Items with a null id still match but are omitted from `item_ids`. Duplicate items count once. Documents with
    duplicate or null ids are each evaluated on their own text. If the benchmark is empty, nothing is contaminated.
    """
    with temporary_stages(docs.sparkSession):
        return checkpoint_rows(
            _compute_contamination(docs, benchmark, rule).drop(*ROW_KEY), lasting=True
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of `docs` that `detect_contamination` does not flag, preserving all columns."""
    with temporary_stages(docs.sparkSession):
        return exclude_rows(
            docs, _compute_contamination(docs, benchmark, rule).filter("contaminated")
        )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    texts = select_keyed_texts(docs)
    item_windows = checkpoint_rows(_item_windows(benchmark, rule.window_words))
    shingles = checkpoint_rows(
        _window_shingles(item_windows.select("words").distinct())
    )
    widths = sorted(
        shingles.agg(
            F.collect_set(F.least(F.size("words"), F.lit(_SHINGLE_WORDS)))
        ).first()[0]
    )
    prefixes = checkpoint_rows(_rarest_shingles(shingles, texts, widths))

    scan = partial(
        _scan_texts,
        wanted=BloomFilter(prefixes, "token"),
        widths=widths,
        window_words=rule.window_words,
    )
    scanned = checkpoint_rows(
        texts.withColumn("scan", sliced_udf(scan, _SCAN_SCHEMA)("text")).select(
            *ROW_KEY, "doc_id", "scan.*"
        )
    )
    occurrences = checkpoint_rows(
        _verify_candidates(
            scanned.select(*ROW_KEY, "n_words", F.inline("sightings")), prefixes, rule
        )
    )
    hits = join_skewed(occurrences, item_windows.drop("words"), "window").groupBy(
        *ROW_KEY
    )
    hits = hits.agg(
        F.collect_set("span").alias("spans"), F.collect_set("item_id").alias("items")
    )

    result = scanned.drop("sightings").join(checkpoint_rows(hits), ROW_KEY, "left")
    result = result.withColumn(
        "hit_spans", F.coalesce(spans.merge_spans(F.col("spans")), F.array())
    )
    result = result.withColumn("n_hit", spans.covered_length(F.col("hit_spans")))
    result = result.withColumn(
        "item_ids", F.coalesce(F.sort_array("items"), F.array())
    ).drop("spans", "items")
    n_hit = F.col("n_hit")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= rule.percent * F.col("n_words"))
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (item_id, words, window) rows, where `window` is a digest of the words."""

    def sliding_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - window_words, F.lit(0))
        )
        return F.transform(
            starts,
            lambda start: F.array_compact(
                F.array(*(F.get(words, start + i) for i in range(window_words)))
            ),
        )

    tokenized = benchmark.select(
        "item_id", sliced_udf(_split_words, "array<string>")("text").alias("all_words")
    )
    windows = tokenized.select(
        "item_id", F.explode(let(F.col("all_words"), sliding_windows)).alias("words")
    )
    return (
        windows.filter(F.size("words") > 0)
        .distinct()
        .withColumn("window", _digest(F.col("words")))
    )


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Return (words, offset, token) for each shingle of each window."""

    def hash_shingles(texts: pa.Array) -> pa.ListArray:
        hashes, offsets = Words.of(texts, PUNCTUATION_TRANSLATION).shingles(
            _SHINGLE_WORDS
        )
        return to_list_array(hashes.view(np.int64), offsets)

    tokens = sliced_udf(hash_shingles, "array<bigint>")(F.array_join("words", " "))
    return windows.select("words", F.posexplode(tokens).alias("offset", "token"))


def _rarest_shingles(
    shingles: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each window's prefix: its rarest shingle in `texts`. Drop windows with a shingle that never occurs."""
    known_tokens_udf = sliced_udf(
        partial(
            _find_known_tokens, wanted=BloomFilter(shingles, "token"), widths=widths
        ),
        "array<bigint>",
    )
    frequencies = (
        texts.select(F.explode(known_tokens_udf("text")).alias("token"))
        .groupBy("token")
        .count()
    )
    shingle_counts = join_skewed(
        shingles, checkpoint_rows(frequencies), "token", "left"
    ).fillna(0, "count")
    rarest = shingle_counts.groupBy("words").agg(
        F.min(F.struct("count", "token", "offset")).alias("rarest")
    )
    return rarest.select("words", "rarest.*").filter("count > 0").drop("count")


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the row key, `window` and word `span` of every exact window match."""
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    context_start = F.greatest(F.col("position") - rule.window_words + 1, F.lit(0))
    candidate_words = F.slice(
        F.split(F.col("context").cast("string"), " +"),
        (start - context_start + 1).cast("int"),
        length,
    )
    matches = join_skewed(candidates, prefixes, "token").filter(
        F.when(in_bounds, candidate_words == F.col("words"))
    )
    span = spans.span(start, start + length)
    return matches.select(
        *ROW_KEY, _digest(F.col("words")).alias("window"), span.alias("span")
    )


def _digest(words: Column) -> Column:
    return F.unhex(F.sha2(F.array_join(words, " "), 256))


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [
            text.translate(PUNCTUATION_TRANSLATION).split()
            for text in to_byte_strings(texts)
        ],
        pa.list_(pa.string()),
    )


def _find_known_tokens(
    texts: pa.Array, wanted: BloomFilter, widths: list[int]
) -> pa.ListArray:
    words = Words.of(texts, PUNCTUATION_TRANSLATION)
    tokens, word_indices = _find_candidate_shingles(words, wanted, widths)
    return to_list_array(tokens, np.searchsorted(word_indices, words.bounds))


def _scan_texts(
    texts: pa.Array, wanted: BloomFilter, widths: list[int], window_words: int
) -> pa.StructArray:
    """Return each text's word count and Bloom filter hits, with enough context to verify any window at each hit."""
    words = Words.of(texts, PUNCTUATION_TRANSLATION)
    tokens, word_indices = _find_candidate_shingles(words, wanted, widths)
    rows = np.searchsorted(words.bounds, word_indices, "right") - 1
    starts = words.starts[
        np.maximum(word_indices - window_words + 1, words.bounds[rows])
    ]
    ends = words.ends[
        np.minimum(word_indices + window_words, words.bounds[rows + 1]) - 1
    ]
    contexts = pa.array(
        [words.folded[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
    candidates = to_struct_array(
        token=tokens, position=word_indices - words.bounds[rows], context=contexts
    )
    return to_struct_array(
        n_words=words.counts,
        sightings=to_list_array(
            candidates, np.searchsorted(word_indices, words.bounds)
        ),
    )


def _find_candidate_shingles(
    words: Words, wanted: BloomFilter, widths: list[int]
) -> np.ndarray:
    """Return hashes and first-word indices for shingles of the given `widths` that pass `wanted`, sorted by index."""

    def iter_candidates_by_width() -> Iterator[np.ndarray]:
        yield np.zeros((2, 0), np.int64)
        for width in widths:
            hashes, offsets = words.shingles(width)
            indices = wanted.passing(hashes)
            rows = np.searchsorted(offsets, indices, "right") - 1
            yield np.stack(
                [
                    hashes[indices].view(np.int64),
                    words.bounds[rows] + indices - offsets[rows],
                ]
            )

    candidates = np.hstack(list(iter_candidates_by_width()))
    return candidates[:, np.argsort(candidates[1])]
