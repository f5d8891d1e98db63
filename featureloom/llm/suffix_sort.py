"""Depth-limited suffix array built with most-significant-digit (MSD) radix sort."""

import numpy as np

from featureloom.llm.arrays import concat_ranges, run_start_mask, unaligned_view

# The first digit is packed into one sort key with the bucket, so it is half as wide as the others.
FIRST_DIGIT_BYTES, DIGIT_BYTES = 4, 8


def group_equal_prefixes(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket's suffixes by their first `depth` bytes and return groups of equal prefixes.

    Each pass sorts and splits every group by its next digit. Singleton groups are dropped, so the
    groups left after the last pass are exactly the repeated substrings.
    Returns the group members as indices into `starts`, and the start offset of each group.
    """
    keys = unaligned_view(data, "<u4")[starts].byteswap().astype(np.uint64)
    keys |= buckets.astype(np.uint64) << np.uint64(32)
    indices = np.argsort(keys)
    indices, is_group_start = _drop_singletons(
        indices, run_start_mask(keys.take(indices))
    )

    words = unaligned_view(data, "<u8")
    for offset in [
        *range(FIRST_DIGIT_BYTES, depth - DIGIT_BYTES, DIGIT_BYTES),
        depth - DIGIT_BYTES,
    ]:
        digits = words[offset:][starts.take(indices)]
        # Only groups whose members differ in this digit need sorting.
        if len(
            split_points := np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        ):
            bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
            groups = np.searchsorted(bounds, split_points) - 1
            groups = groups[run_start_mask(groups)]
            sizes = bounds[groups + 1] - bounds[groups]
            positions = concat_ranges(bounds[groups], sizes)
            order = positions[
                np.lexsort([digits[positions].byteswap(), np.repeat(groups, sizes)])
            ]
            indices[positions] = indices[order]
            is_group_start[positions] |= run_start_mask(digits[order])
            indices, is_group_start = _drop_singletons(indices, is_group_start)
    return indices, np.flatnonzero(is_group_start)


def _drop_singletons(
    indices: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~(is_group_start & np.roll(is_group_start, -1))
    return indices[is_tied], is_group_start[is_tied]


def duplicate_mask(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Flag each start whose `depth` bytes match those of an earlier entry in the same bucket."""
    indices, group_starts = group_equal_prefixes(data, starts, buckets, depth)
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[indices] = True
    is_duplicate[np.minimum.reduceat(indices, group_starts)] = False
    return is_duplicate
