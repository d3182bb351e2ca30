"""Build suffix and longest common prefix (LCP) arrays for a shard of bytes, and merge sorted runs across shards."""

from collections import deque
from collections.abc import Iterable

import numpy as np

from pitwall.llm.arrays import sliding_uint64_view, run_start_mask

# Two ranks and a position fit in one 64-bit sort key.
_POSITION_BITS = 20
MAX_SHARD_BYTES = 2**_POSITION_BITS - 1

_INITIAL_DEPTH = 5
_LANES = 8192


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of `data` by prefix doubling (Larsson and Sadakane, TCS 2007).

    Suffixes are first grouped by their leading bytes. Each pass sorts only the groups that are still tied, by the
    rank of the suffix `depth` bytes ahead, which doubles the depth. A group's rank is its position in the array.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    prefixes = (
        sliding_uint64_view(_zero_pad(data), ">")[:size] >> 64 - 8 * _INITIAL_DEPTH
    ).astype(np.int64)
    # Include the remaining length in the key to distinguish zero bytes in the data from trailing padding.
    keys = prefixes << 3 | np.minimum(size - suffixes, _INITIAL_DEPTH)
    depth = _INITIAL_DEPTH
    while len(slots):
        sorted_keys = np.sort(keys << _POSITION_BITS | suffixes)
        suffix_array[slots] = suffixes = sorted_keys & MAX_SHARD_BYTES
        is_group_start = run_start_mask(sorted_keys >> _POSITION_BITS)
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(slots * is_group_start) + 1
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << _POSITION_BITS | ranks[suffixes + depth]
        depth = 2 * depth
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, capped at `limit` bytes.

    In text order the LCP decreases by at most one, so each comparison resumes where the last one stopped (Kasai et
    al., CPM 2001). The scan is vectorised over thousands of text segments and compares eight bytes at a time.
    """
    size = len(data)
    blocks = sliding_uint64_view(_zero_pad(data))
    predecessors = np.full(size, size)
    lcp = np.zeros(size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lane_size = size // _LANES + 1
    match_lengths = np.zeros(_LANES, np.int64)
    for step in range(lane_size):
        current = np.arange(step, size, lane_size)
        previous = predecessors[step::lane_size].copy()
        max_lengths = np.minimum(size - np.maximum(current, previous), limit)
        match_lengths = np.maximum(match_lengths[: len(current)] - 1, 0)
        lanes = np.flatnonzero(match_lengths < max_lengths)
        while len(lanes):
            diff_bits = (
                blocks[current[lanes] + match_lengths[lanes]]
                ^ blocks[previous[lanes] + match_lengths[lanes]]
            )
            match_lengths[lanes] += np.bitwise_count(~diff_bits & diff_bits - 1) // 8
            lanes = lanes[diff_bits == 0]
            lanes = lanes[match_lengths[lanes] < max_lengths[lanes]]
        lcp[step::lane_size] = match_lengths = np.minimum(match_lengths, max_lengths)
    return lcp[suffix_array]


def merge_runs(
    values: np.ndarray, runs: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `runs` pairwise by binary search. Each run holds indexes into `values` in strictly ascending value order.

    Returns a merged run over all distinct values, and the indexes of values that occur in more than one run.
    """
    is_duplicate = np.zeros(len(values), bool)
    queue = deque(run for run in runs if len(run))
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        insertion_points = np.searchsorted(values[left], values[right])
        candidates = left[np.minimum(insertion_points, len(left) - 1)]
        is_match = values[candidates] == values[right]
        is_duplicate[candidates[is_match]] = is_duplicate[right[is_match]] = True
        queue.append(np.insert(left, insertion_points[~is_match], right[~is_match]))
    return queue.pop() if queue else np.arange(0), np.flatnonzero(is_duplicate)


def _zero_pad(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.zeros(8, np.uint8)])
