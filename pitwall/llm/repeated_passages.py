"""Exact substring deduplication: remove all repeated passages using suffix arrays over bounded-size shards.

Sharding the corpus by position would require searching each shard against all others, so it is sharded by content:

1. A window is a passage of the minimum match length. Its anchor is the minimum hash of its fixed-length substrings
   (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003), so equal windows have equal anchors. A segment is a run
   of windows with the same anchor. If that anchor occurs only once, none of them repeats and the segment is pruned.
2. The remaining segments are deduplicated with their counts, sorted by anchor and split into shards. In a shard's
   suffix array, equal windows are adjacent and their longest common prefix (LCP) covers the full window.
3. Only a shard's first and last anchors can extend into other shards, and a frequent anchor may fill many. Their
   sorted windows are merged across those shards by binary search.

Hashes only determine partitioning. Duplicates are confirmed by comparing the bytes themselves.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import arrays, spans
from pitwall.llm.corpus import ROW_KEY, select_keyed_texts, checkpoint_rows
from pitwall.llm.expressions import let
from pitwall.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from pitwall.operators.joins import join_skewed
from pitwall.scratch import temporary_stages
from pitwall.session import get_parallelism

WINDOW_BYTES = 200
SHARD_BYTES = 2**19

# Anchors are computed in chunks of this many windows, regardless of text length.
_CHUNK_WINDOWS = 2**16
# An anchor's windows are split into buckets of about this size for the cross-shard merge.
_MERGED_WINDOWS = 1000
_HALF_FACTOR = 0x9E3779B97F4A7C15

_SEGMENTS_SCHEMA = (
    "array<struct<anchor: bigint, start: int, windows: int, recurs: boolean>>"
)
_REPEATS_SCHEMA = "segment binary, first int, windows int"
_SHARD_FINDINGS_SCHEMA = (
    f"{_REPEATS_SCHEMA}, meeting bigint, shard bigint, rank int, window binary"
)


def remove_repeated_passages(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated passages and return (doc_id, n_bytes, removed, kept) for each row of `docs`.

    A byte of the UTF-8 text is removed if it is in a window of `window_bytes` bytes that also occurs at another
    position, in the same or another document. All occurrences are removed. `removed` holds the maximal (start, end)
    spans and `kept` the remaining bytes, which may be invalid UTF-8 if a span boundary splits a character.

    Null text is treated as empty, and text shorter than a window is unchanged. Texts are never truncated. Each row is
    a separate document regardless of its id, so duplicate rows count as repeats of each other. Other columns are
    ignored, and empty input returns no rows.
    """
    if window_bytes < 8 or not 0 < shard_bytes <= MAX_SHARD_BYTES - 2 * window_bytes:
        raise ValueError(
            f"A window needs 8 bytes, and a shard with a segment must fit {MAX_SHARD_BYTES} bytes"
        )
    contents = select_keyed_texts(docs).select(
        *ROW_KEY, "doc_id", F.col("text").cast("binary").alias("content")
    )
    with temporary_stages(docs.sparkSession):
        runs = checkpoint_rows(
            _find_repeated_runs(contents, window_bytes, shard_bytes), lasting=True
        )
    removed = F.coalesce("runs", F.array())
    return contents.join(runs, ROW_KEY, "left").select(
        "doc_id",
        F.length("content").cast("bigint").alias("n_bytes"),
        removed.alias("removed"),
        spans.remove_byte_spans(F.col("content"), removed).alias("kept"),
    )


def _find_repeated_runs(
    contents: DataFrame, window_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return each row's maximal `runs` of bytes covered by repeated windows, omitting rows with none."""
    candidates = checkpoint_rows(
        _extract_segments(
            contents,
            checkpoint_rows(_segments_with_repeated_anchors(contents, window_bytes)),
        )
    )
    repeats = checkpoint_rows(
        _find_repeated_windows(candidates, window_bytes, shard_bytes)
    )
    start = F.col("start") + F.col("first")
    matches = join_skewed(
        candidates.select(*ROW_KEY, "start", "segment"), repeats, "segment"
    ).groupBy(*ROW_KEY)
    matches = matches.agg(
        F.collect_set(
            spans.span(start, start + F.col("windows") + window_bytes - 1)
        ).alias("spans")
    )
    return matches.select(*ROW_KEY, spans.merge_spans(F.col("spans")).alias("runs"))


def _segments_with_repeated_anchors(
    contents: DataFrame, window_bytes: int
) -> DataFrame:
    """Locate each row's `segments` whose anchor occurs more than once in the corpus, omitting rows with none."""
    winnow_udf = arrays.sliced_udf(
        partial(_split_into_segments, window_bytes=window_bytes), _SEGMENTS_SCHEMA
    )
    segments = checkpoint_rows(
        contents.select(*ROW_KEY, F.inline(winnow_udf("content")))
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum("windows").alias("anchor_windows"),
        F.sum(F.col("recurs").cast("int") + 1).alias("occurrences"),
    )
    repeated_anchors = checkpoint_rows(
        anchor_counts.filter("occurrences > 1").drop("occurrences")
    )
    location = F.struct(
        "anchor",
        "anchor_windows",
        "start",
        (F.col("windows") + window_bytes - 1).alias("length"),
    )
    return (
        join_skewed(segments, repeated_anchors, "anchor")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(location).alias("segments"))
    )


def _extract_segments(contents: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per segment with its `bytes` and their digest, a key shared by identical segments."""

    def with_bytes(content: Column) -> Column:
        return F.transform(
            "segments",
            lambda seg: seg.withField(
                "bytes", content.substr(seg["start"] + 1, seg["length"])
            ),
        )

    segments = contents.join(locations, ROW_KEY).select(
        *ROW_KEY, F.inline(let(F.col("content"), with_bytes))
    )
    return segments.drop("length").withColumn(
        "segment", F.unhex(F.left(F.sha2("bytes", 256), F.lit(32)))
    )


def _find_repeated_windows(
    segments: DataFrame, window_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return (segment, first, windows) for each run of repeated windows. Runs may overlap."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in arrays.slice_ranges(
                pc.binary_length(batch["bytes"]).to_numpy(), shard_bytes
            ):
                yield from _search_shard(batch[start:end], window_bytes)

    distinct_segments = segments.groupBy(
        "anchor", "anchor_windows", "segment", "bytes"
    ).agg(F.count("*").alias("copies"))
    partitioned = distinct_segments.repartitionByRange(
        get_parallelism(segments.sparkSession), "anchor", "segment"
    )
    sorted_segments = partitioned.sortWithinPartitions("anchor", "segment").withColumn(
        "place", F.monotonically_increasing_id()
    )
    findings = checkpoint_rows(
        sorted_segments.mapInArrow(search_partition, _SHARD_FINDINGS_SCHEMA)
    )
    within_shards = findings.filter(F.col("meeting").isNull()).select(
        "segment", "first", "windows"
    )
    across_shards = (
        findings.filter(F.col("meeting").isNotNull())
        .groupBy("meeting")
        .applyInArrow(_merge_shard_windows, _REPEATS_SCHEMA)
    )
    return within_shards.union(across_shards)


def _split_into_segments(contents: pa.Array, window_bytes: int) -> pa.ListArray:
    """Split each text into segments. `recurs` is true if the anchor occurs more than once within the segment."""
    data, bounds = arrays.flatten_bytes(contents)
    split_points = np.concatenate([bounds, bounds - window_bytes + 1])
    chunk_results = [
        (np.zeros(0, np.uint64), np.arange(0), np.arange(0), np.zeros(0, bool))
    ]
    for offset in range(0, len(data) - window_bytes + 1, _CHUNK_WINDOWS):
        hashes, min_hashes = _window_min_hashes(
            data[offset : offset + _CHUNK_WINDOWS + window_bytes - 1], window_bytes
        )
        is_run_start = arrays.run_start_mask(min_hashes)
        is_run_start[
            split_points[
                (split_points >= offset) & (split_points < offset + len(min_hashes))
            ]
            - offset
        ] = True
        run_starts = _split_long_runs(
            np.flatnonzero(is_run_start), len(min_hashes), window_bytes
        )
        window_counts = np.diff(run_starts, append=len(min_hashes))
        # If a window starts with the anchor and the next window still contains it, the anchor occurs again.
        anchor_positions = np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
        recurs = np.searchsorted(
            anchor_positions, run_starts + window_counts - 1
        ) > np.searchsorted(anchor_positions, run_starts)
        chunk_results.append(
            (min_hashes[run_starts], run_starts + offset, window_counts, recurs)
        )
    anchors, starts, window_counts, recurs = map(np.concatenate, zip(*chunk_results))
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    is_within_text = starts + window_bytes <= bounds[text_indices + 1]
    segments = arrays.to_struct_array(
        anchor=anchors.view(np.int64),
        start=(starts - bounds[text_indices]).astype(np.int32),
        windows=window_counts.astype(np.int32),
        recurs=recurs,
    )
    return arrays.to_list_array(
        segments.filter(is_within_text), np.searchsorted(starts[is_within_text], bounds)
    )


def _split_long_runs(run_starts: np.ndarray, end: int, max_length: int) -> np.ndarray:
    """Split runs longer than `max_length` and return all start offsets. Only periodic text produces such long runs."""
    piece_counts = (np.diff(run_starts, append=end) - 1) // max_length + 1
    return np.repeat(run_starts, piece_counts) + max_length * arrays.concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )


def _window_min_hashes(
    data: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the substring (up to a third of a window) at each position, and each window's minimum hash."""
    hashes = arrays.mix64(arrays.sliding_uint64_view(data).copy())
    length = 8
    while 6 * length <= window_bytes:
        hashes = (
            hashes[:-length] * pow(_HALF_FACTOR, length // 8, 2**64) + hashes[length:]
        )
        length = 2 * length
    min_hashes, width = hashes, 1
    while step := min(width, window_bytes - length + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return hashes, min_hashes


def _search_shard(shard: pa.RecordBatch, window_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows repeated within a shard, then the sorted windows that may also be in other shards."""
    data, bounds = arrays.flatten_bytes(shard["bytes"])
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        build_lcp_array(data, suffix_array, window_bytes) < window_bytes
    )
    byte_to_segment = arrays.owners(bounds)
    is_full_window = (
        np.arange(len(data)) + window_bytes <= bounds[byte_to_segment + 1]
    )[suffix_array]
    starts = suffix_array[is_full_window]
    group_ids = group_ids[is_full_window]
    segment_indices = byte_to_segment[starts]

    def build_findings(
        run_starts: np.ndarray, window_counts: np.ndarray, **merge_columns: pa.Array
    ) -> pa.RecordBatch:
        merge_types = {
            "meeting": pa.int64(),
            "shard": pa.int64(),
            "rank": pa.int32(),
            "window": pa.binary(),
        }
        base_columns = {
            "segment": shard["segment"].take(byte_to_segment[run_starts]),
            "first": pa.array(
                run_starts - bounds[byte_to_segment[run_starts]], pa.int32()
            ),
            "windows": pa.array(window_counts, pa.int32()),
        }
        nulls = pa.nulls(len(run_starts))
        return pa.record_batch(
            base_columns
            | {
                name: merge_columns.get(name, nulls).cast(dtype)
                for name, dtype in merge_types.items()
            }
        )

    is_repeated = np.zeros(len(data), np.int8)
    is_repeated[starts] = (
        np.bincount(group_ids, shard["copies"].to_numpy()[segment_indices])[group_ids]
        > 1
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=0)).reshape(-1, 2).T
    )
    yield build_findings(run_starts, run_ends - run_starts)

    anchors = shard["anchor"].to_numpy()
    boundary_starts = starts[
        arrays.run_start_mask(group_ids)
        & ((anchors == anchors[0]) | (anchors == anchors[-1]))[segment_indices]
    ]
    windows = np.lib.stride_tricks.sliding_window_view(data, window_bytes)[
        boundary_starts
    ]
    digests = np.zeros(len(boundary_starts), np.uint64)
    blocks = arrays.sliding_uint64_view(data)
    for offset in (*range(0, window_bytes - 8, 8), window_bytes - 8):
        digests = arrays.mix64(digests + blocks[boundary_starts + offset])
    bucket_counts = shard["anchor_windows"].to_numpy() // _MERGED_WINDOWS + 1
    yield build_findings(
        boundary_starts,
        np.ones_like(boundary_starts),
        meeting=pa.array(
            anchors[byte_to_segment[boundary_starts]]
            + digests.view(np.int64) % bucket_counts[byte_to_segment[boundary_starts]]
        ),
        shard=pa.repeat(shard["place"][0], len(boundary_starts)),
        rank=pa.array(np.arange(len(boundary_starts))),
        window=pa.Array.from_buffers(
            pa.binary(window_bytes),
            len(boundary_starts),
            [None, pa.py_buffer(windows.ravel())],
        ),
    )


def _merge_shard_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the windows that occur in multiple shards. Only distinct windows are retained between batches."""
    merged = None
    for batch in batches:
        sorted_batch = batch.sort_by([("shard", "ascending"), ("rank", "ascending")])
        rows = (
            sorted_batch
            if merged is None
            else pa.concat_batches([merged, sorted_batch])
        )
        run_starts = (
            len(rows)
            - len(sorted_batch)
            + np.flatnonzero(arrays.run_start_mask(sorted_batch["shard"].to_numpy()))
        )
        data, bounds = arrays.flatten_bytes(rows["window"])
        distinct_indices, duplicate_indices = merge_runs(
            data.view(f"S{bounds[1]}"), np.split(np.arange(len(rows)), run_starts)
        )
        merged = rows.take(distinct_indices)
        yield rows.select(["segment", "first", "windows"]).take(duplicate_indices)
