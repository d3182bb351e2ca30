"""Executor-side helpers for slicing Arrow batches to a bounded size and viewing them as flat NumPy arrays.

Variable-length rows are stored contiguously in one array. Their `offsets` hold the start of each row, followed by
the end of the last row.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input text, so limit each slice to this size plus one row.
SLICE_BYTES = 2**20


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that runs `kernel` on slices of about `slice_size` bytes or elements, never splitting rows."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_nested(batch.type)
                else pc.binary_length(batch)
            )
            for start, end in slice_ranges(sizes.fill_null(0).to_numpy(), slice_size):
                yield kernel(batch[start:end])
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def slice_ranges(sizes: np.ndarray, slice_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges whose `sizes`, excluding the last row, sum to less than `slice_size`."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // slice_size))
    return pairwise([*starts.tolist(), len(sizes)])


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert `texts` to byte strings, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Decode `texts`, treating nulls as empty. Invalid UTF-8, which Spark allows, becomes replacement characters."""
    return (text.decode(errors="replace") for text in to_byte_strings(texts))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their row offsets, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + sizes[i])` for all i."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each row. Empty rows sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and the new row offsets."""
    distinct, _, distinct_offsets = value_counts_per_row(values, offsets)
    return distinct, distinct_offsets


def value_counts_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts, and the new row offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_run_start = run_start_mask(sorted_values)
    is_run_start[offsets[offsets < len(sorted_values)]] = True
    starts = np.flatnonzero(is_run_start)
    return (
        sorted_values[starts],
        np.diff(starts, append=len(sorted_values)),
        np.searchsorted(starts, offsets),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_uint64_view(data: bytes | np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a sliding-window view whose element i is the eight bytes at offset i, read as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
