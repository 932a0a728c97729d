"""Build depth-limited suffix and longest common prefix (LCP) arrays for a single shard."""

import numpy as np

from tillhouse.llm.arrays import sliding_uint64

# Two ranks and a position must fit in one 64-bit sort key.
POSITION_BITS = 21
MAX_BYTES = (1 << POSITION_BITS) - 1
_LANE = 32
_DEEP_THRESHOLD = 16


def sort_suffixes(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, comparing only the first ``depth`` bytes and zero-padding past the end.

    Uses prefix doubling from Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes are grouped
    by their first ``prefix_length`` bytes, and each pass sorts every group by the rank of the suffix ``step``
    bytes ahead. Singleton groups are skipped in later passes. Each pass uses a single sort for all groups.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes.")
    prefix_length = min(depth, (63 - POSITION_BITS) // 8)
    slots = np.arange(len(data))
    keys = (sliding_uint64(data).byteswap() >> np.uint64(64 - 8 * prefix_length)).view(
        np.int64
    ) << POSITION_BITS | slots
    suffix_array = np.empty(len(data), np.int64)
    rank = np.zeros(len(data) + depth, np.int32)
    while len(slots):
        # Groups with long prefixes rarely split, so their keys are nearly sorted and a stable merge sort is faster.
        keys.sort(stable=prefix_length > _DEEP_THRESHOLD)
        suffix_array[slots] = suffixes = keys & MAX_BYTES
        if prefix_length == depth:
            break
        is_boundary = np.ones(len(keys) + 1, bool)
        np.greater(keys[1:] ^ keys[:-1], MAX_BYTES, out=is_boundary[1:-1])
        rank[suffixes] = group_ranks = np.maximum.accumulate(
            (slots + 1) * is_boundary[:-1]
        )

        unsorted = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        step = min(prefix_length, depth - prefix_length)
        keys = (
            group_ranks[unsorted] << POSITION_BITS | rank[step:][suffixes]
        ) << POSITION_BITS | suffixes
        prefix_length += step
    return suffix_array


def compute_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``depth`` bytes.

    As in Kasai et al. (2001), suffixes are visited in text order. The LCP drops by at most one per step, so
    comparisons resume from there. The text is split into lanes that are processed in lockstep for vectorization.
    """
    size = len(data)
    num_lanes = -(-len(data) // _LANE)
    words = sliding_uint64(data, depth + _LANE)
    predecessors = np.full(num_lanes * _LANE, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]

    lengths = np.empty((num_lanes, _LANE), np.int32)
    positions = np.arange(num_lanes) * _LANE
    lcp = np.zeros(num_lanes, np.int64)
    expected_predecessors = np.zeros(num_lanes, np.int64)
    for step, lane_predecessors in enumerate(
        predecessors.reshape(num_lanes, _LANE).T.copy()
    ):
        # Suffixes tied at the depth limit are not fully sorted, so reuse their LCP only if both advance by one byte.
        lcp = np.maximum(lcp - 1, 0) * (
            (lcp < depth) | (lane_predecessors == expected_predecessors)
        )
        active_lanes = np.arange(num_lanes)
        match_lengths = lcp
        while len(active_lanes):
            diff_bits = (
                words[positions[active_lanes] + match_lengths]
                ^ words[lane_predecessors[active_lanes] + match_lengths]
            )
            lcp[active_lanes] = match_lengths = match_lengths + (
                np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
            )
            still_matching = np.flatnonzero((diff_bits == 0) & (match_lengths < depth))
            active_lanes = active_lanes[still_matching]
            match_lengths = match_lengths[still_matching]
        lengths[:, step] = lcp = np.minimum(lcp, depth)
        positions = positions + 1
        expected_predecessors = lane_predecessors + 1
    return np.minimum(
        lengths.ravel()[suffix_array],
        size - np.maximum(suffix_array, np.append(size, suffix_array)[:-1]),
    )
