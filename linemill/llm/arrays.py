"""NumPy helpers for ragged arrays: many short sequences stored as segments of one flat array."""

from collections.abc import Iterator

import numpy as np

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Segments must be non-empty, and unsigned sums wrap on overflow."""
    return np.add.reduceat(values, offsets[:-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search an ascending array, returning each target's index and whether it was found."""
    if not len(sorted_values):
        return np.zeros(targets.shape, np.int64), np.zeros(targets.shape, bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def find_member_indices(hashes: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes in a small ascending set, prefiltering with a bitmap."""
    bitmap = np.zeros(2**18, bool)
    bitmap[sorted_set >> 46] = True
    candidates = np.flatnonzero(bitmap[(hashes >> 46).view(np.int64)])
    return candidates[search_sorted(sorted_set, hashes[candidates])[1]]


def split_by_load(loads: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose load exceeds ``limit`` by at most their last element."""
    bounds = run_offsets(lengths_to_offsets(loads)[:-1] // limit).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def window_minima(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Group sliding windows by the position of their minimum hash, taking the leftmost on ties.

    Segment ``i`` has ``counts[i]`` windows of ``width`` hashes, the first at ``starts[i]``. For
    each run of windows with the same minimum, returns its segment id, first window, window count
    and the position of the minimum. Hashes are compared by their upper 32 bits.
    """
    segment_ids = np.flatnonzero(counts > 0)
    if not len(segment_ids):
        return (segment_ids,) * 4
    starts, ends = starts[segment_ids], (starts + counts)[segment_ids]
    minima = hashes & ~_LOW_32_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step

    is_boundary = np.zeros(len(minima) + 1, bool)
    is_boundary[1:-1] = minima[1:] != minima[:-1]
    is_boundary[starts] = is_boundary[ends] = True
    bounds = np.flatnonzero(is_boundary)
    run_segments = np.searchsorted(starts, bounds[:-1], "right") - 1
    in_segment = (run_segments >= 0) & (bounds[:-1] < ends[run_segments])
    run_starts = bounds[:-1][in_segment]
    min_positions = (minima[run_starts] & _LOW_32_MASK).astype(np.int64)
    return (
        segment_ids[run_segments[in_segment]],
        run_starts,
        np.diff(bounds)[in_segment],
        min_positions,
    )


def merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals within each group."""
    group_prefix = group_ids.astype(np.int64) << 32
    starts = np.sort(group_prefix + starts)
    ends = np.sort(group_prefix + ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
