"""Suffix array construction for a block of bytes, using the two-stage sort of Itoh and Tanaka (1999).

Suffixes are compared on their first ``depth`` bytes only, which is enough to find repeats of that length and
also bounds the work on periodic text. The block must be non-empty and is treated as zero-padded at the end.
"""

from __future__ import annotations

import numpy as np

from strongroom.llm.batches import sliding_uint64_view, find_equal_runs


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes."""
    is_s_type = s_type_mask(data)
    return _induced_sort(
        data, is_s_type, _sort_by_prefix(data, np.flatnonzero(is_s_type), depth)
    )


def s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those smaller than the next suffix, based on the first differing byte."""
    starts, counts = find_equal_runs(data)
    is_ascending = np.zeros(len(starts), bool)
    is_ascending[:-1] = data[starts[:-1]] < data[starts[1:]]
    return np.repeat(is_ascending, counts)


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous entry, capped at ``depth``."""
    keys = _build_sort_keys(data, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    pending = np.arange(1, len(suffixes))
    byte_thresholds = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    for offset in range(0, depth, 8):
        diff_bits = (
            keys[suffixes[pending] + offset] ^ keys[suffixes[pending - 1] + offset]
        )
        lcp[pending] += 8 - np.searchsorted(byte_thresholds, diff_bits, "right")
        pending = pending[diff_bits == 0]
    return np.minimum(lcp, depth)


def _build_sort_keys(data: np.ndarray, depth: int) -> np.ndarray:
    """Pack the eight bytes at each offset into a big-endian integer, which preserves lexicographic order."""
    return sliding_uint64_view(
        np.concatenate([data, np.zeros(depth + 8, np.uint8)]), ">"
    ).astype(np.uint64)


def _sort_by_prefix(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Stage 1: sort by the first eight bytes, then re-sort only tied groups by as many more bytes as fit in a key."""
    keys = _build_sort_keys(data, depth)
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while offset < depth and len(tied):
        group_id_bytes = (int(group_ids[-1]).bit_length() + 7) // 8
        key = keys[suffixes[tied] + offset]
        if group_id_bytes:
            key = group_ids << np.uint64(64 - 8 * group_id_bytes) | key >> np.uint64(
                8 * group_id_bytes
            )
        order = np.argsort(key)
        suffixes[tied] = suffixes[tied[order]]
        _, counts = find_equal_runs(key[order])
        tied = tied[np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        group_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        offset += 8 - group_id_bytes
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Stage 2: scan the first-byte buckets in order, inducing each L-type suffix's position from its successor.

    L-type suffixes precede S-type suffixes within a bucket. Each step scans all of the bucket's entries that
    have been placed but not yet scanned.
    """
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    s_type_starts = bucket_ends - np.bincount(data[sorted_s_suffixes], minlength=256)
    suffixes = np.empty(len(data), np.int64)

    def append_to_buckets(new_suffixes: np.ndarray, heads: np.ndarray) -> None:
        starts, counts = find_equal_runs(data[new_suffixes])
        buckets = data[new_suffixes[starts]]
        suffixes[
            np.repeat(heads[buckets] - starts, counts) + np.arange(len(new_suffixes))
        ] = new_suffixes
        heads[buckets] += counts

    def induce_from_range(start: int, end: int) -> None:
        predecessors = suffixes[start:end] - 1
        l_suffixes = predecessors[(predecessors >= 0) & ~is_s_type[predecessors]]
        append_to_buckets(
            l_suffixes[np.argsort(data[l_suffixes], kind="stable")], l_type_heads
        )

    append_to_buckets(sorted_s_suffixes, s_type_starts.copy())
    l_type_heads = bucket_ends - bucket_sizes
    append_to_buckets(np.array([len(data) - 1]), l_type_heads)
    for bucket in np.flatnonzero(bucket_sizes):
        scan_end = bucket_ends[bucket] - bucket_sizes[bucket]
        while scan_end < l_type_heads[bucket]:
            scan_start = scan_end
            scan_end = l_type_heads[bucket]
            induce_from_range(scan_start, scan_end)
        induce_from_range(s_type_starts[bucket], bucket_ends[bucket])
    return suffixes
