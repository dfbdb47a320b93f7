"""Suffix array construction, longest common prefix (LCP) arrays and run merging for one shard of text, in NumPy."""

from __future__ import annotations

import numpy as np

from tripmesh.llm import arrays
from tripmesh.llm.fingerprints import doubling_steps

# Pack two ranks and a position into one 64-bit key, since sorting the keys is several times faster than an argsort.
_FIELD_BITS = 21
_FIRST_KEY_BYTES = 5
MAX_TEXT_BYTES = (1 << _FIELD_BITS) - 1

_LANE_LENGTH = 64


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes, treating the text as zero-padded at the end.

    Uses Larsson-Sadakane prefix doubling: suffixes that tie on their first h bytes are ordered by the rank of the
    suffix h bytes later, which doubles h. Singleton groups are already sorted and are skipped in later passes.
    """
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"a shard holds at most {MAX_TEXT_BYTES} bytes")
    order = np.arange(size)
    rank = np.zeros(size + depth, dtype=np.int64)

    def refine_groups(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        packed = np.sort(keys << _FIELD_BITS | order[indices])
        order[indices] = suffixes = packed & MAX_TEXT_BYTES
        is_group_start = arrays.is_run_start(packed >> _FIELD_BITS)
        rank[suffixes] = np.maximum.accumulate((indices + 1) * is_group_start)
        return indices[~(is_group_start & arrays.is_run_end(is_group_start))]

    prefix_length = min(_FIRST_KEY_BYTES, depth)
    prefixes = _sliding_uint64_view(text, ">", 0)[:size] >> (64 - 8 * prefix_length)
    unsorted = refine_groups(np.arange(size), prefixes.astype(np.int64))
    for step in doubling_steps(prefix_length, depth):
        tied_suffixes = order[unsorted]
        unsorted = refine_groups(
            unsorted, rank[tied_suffixes] << _FIELD_BITS | rank[tied_suffixes + step]
        )
    return order


def common_prefix_lengths(
    text: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``depth``; 0 for the first.

    Uses Kasai's algorithm: scanning in text order, the LCP drops by at most one byte from one suffix to the next.
    The scan is vectorised by splitting the text into lanes that advance in lockstep.
    """
    size = len(text)
    n_lanes = -(-len(text) // _LANE_LENGTH)
    uint64_view = _sliding_uint64_view(text, "<", depth + _LANE_LENGTH)
    predecessors = np.full(n_lanes * _LANE_LENGTH, -1)
    predecessors[order[1:]] = order[:-1]
    lcp = np.empty_like(predecessors)
    lane_lcp = np.zeros(n_lanes, dtype=np.int64)
    prev_pred_positions = np.full(n_lanes, -1)
    for step in range(_LANE_LENGTH):
        positions = np.arange(step, len(predecessors), _LANE_LENGTH)
        pred_positions = predecessors[positions]
        # Suffixes tied at full depth are not fully sorted, so only reuse their LCP if both advance by one byte.
        can_reuse = (pred_positions >= 0) & (
            (lane_lcp < depth) | (pred_positions == prev_pred_positions + 1)
        )
        lane_lcp = np.maximum(lane_lcp - 1, 0) * can_reuse
        active_lanes = np.flatnonzero(pred_positions >= 0)
        while len(active_lanes):
            n_matched = lane_lcp[active_lanes]
            diff_bits = (
                uint64_view[positions[active_lanes] + n_matched]
                ^ uint64_view[pred_positions[active_lanes] + n_matched]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            lane_lcp[active_lanes] = n_matched = np.minimum(
                n_matched + equal_bytes, depth
            )
            active_lanes = active_lanes[(diff_bits == 0) & (n_matched < depth)]
        lcp[positions], prev_pred_positions = lane_lcp, pred_positions
    return lcp[order]


def merge_runs(strings: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first equal row for each row of a byte matrix. Each run of rows must be sorted.

    Runs are merged pairwise until one remains: each string in the right run is located in the left run by binary
    search. Strings are prefixed with their pair id, so that a single search handles all pairs.
    """
    size, width = strings.shape
    keys = np.empty(size, dtype=[("pair", ">u4"), ("string", f"S{width}")])
    keys["string"] = np.ascontiguousarray(strings).view(f"S{width}").ravel()
    keys, struct_dtype = keys.view(f"S{keys.itemsize}"), keys.dtype
    run_ids = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    keys.view(struct_dtype)["pair"] = run_ids
    is_first = arrays.is_run_start(keys)
    keys = keys[is_first]
    row_ids = np.flatnonzero(is_first)
    run_ids = run_ids[is_first]
    duplicate_pairs = [
        (np.flatnonzero(~is_first), row_ids[np.cumsum(is_first)[~is_first] - 1])
    ]
    while size and run_ids[-1]:
        keys.view(struct_dtype)["pair"] = run_ids // 2
        left = np.flatnonzero(run_ids % 2 == 0)
        right = np.flatnonzero(run_ids % 2)
        left_keys, right_keys = keys[left], keys[right]
        insertion_points = np.searchsorted(left_keys, right_keys)
        is_match = left_keys.take(insertion_points, mode="clip") == right_keys
        duplicate_pairs.append(
            (row_ids[right[is_match]], row_ids[left[insertion_points[is_match]]])
        )
        merged = np.insert(left, insertion_points[~is_match], right[~is_match])
        keys = keys[merged]
        row_ids = row_ids[merged]
        run_ids = run_ids[merged] // 2
    first_occurrence = np.arange(size)
    for duplicates, originals in reversed(duplicate_pairs):
        first_occurrence[duplicates] = first_occurrence[originals]
    return first_occurrence


def _sliding_uint64_view(text: np.ndarray, byte_order: str, padding: int) -> np.ndarray:
    """Return a view of the eight bytes at each position as a uint64, extending ``padding`` positions past the end."""
    padded = np.concatenate([text, np.zeros(padding + 8, dtype=np.uint8)])
    return np.ndarray(len(text) + padding + 1, f"{byte_order}u8", padded, strides=(1,))
