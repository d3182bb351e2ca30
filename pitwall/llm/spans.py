"""Native Spark expressions for arrays of spans: structs with a zero-based `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.llm.expressions import let, array_cumsum, array_sum

_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return (start, end, value) for each leftmost non-overlapping match, with offsets in code points.

    `pattern` must never produce an empty match.
    """

    def to_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = array_cumsum(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: span(end - F.length(value), end).withField(
                "value", value
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        matches,
        lambda values: F.when(F.size(values) > 0, to_spans(values)).otherwise(
            F.array()
        ),
    )


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return let(
        sorted_bounds, lambda bounds: merge_bounds(bounds["starts"], bounds["ends"])
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    return array_sum(F.transform(spans, lambda s: s["end"] - s["start"]))


def remove_byte_spans(content: Column, spans: Column) -> Column:
    """Remove already merged byte `spans` from binary `content`. The result may not be valid UTF-8."""
    return F.array_join(
        _extract_gaps(content, spans, 1, lambda gap: gap.cast("string")), ""
    ).cast("binary")


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous range of code points in `text` covered by `spans` with `mask`."""

    def decode_gap(gap: Column) -> Column:
        return F.decode(F.concat(F.lit(_UTF32_BOM), gap), "UTF-32")

    # A fixed-width encoding gives constant-time indexing; in UTF-8 every slice would scan the text from its start.
    gaps = _extract_gaps(
        F.encode(text, "UTF-32"), merge_spans(spans), _UTF32_BYTES, decode_gap
    )
    return F.when(F.size(spans) > 0, F.array_join(gaps, mask)).otherwise(text)


def _extract_gaps(
    content: Column, spans: Column, unit_bytes: int, convert: Callable[[Column], Column]
) -> Column:
    """Return the segments of binary `content` before, between and after `spans`, applying `convert` to each."""

    def slice_gaps(data: Column, excluded_spans: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), excluded_spans["end"])
        ends = F.concat(excluded_spans["start"], F.array(F.length(data)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: convert(data.substr(start + 1, end - start)),
        )

    byte_spans = F.transform(
        spans, lambda s: span(s["start"] * unit_bytes, s["end"] * unit_bytes)
    )
    return let(
        F.struct(content.alias("data"), byte_spans.alias("holes")),
        lambda x: slice_gaps(x["data"], x["holes"]),
    )
