"""Blockwise suffix sorting with a difference cover (Karkkainen, 2007).

For any two positions, some shift below ``PERIOD`` moves both into the cover sample. Once the
sampled suffixes are ranked, two suffixes with the same first ``PERIOD`` bytes can be ordered by a
single rank comparison, regardless of the length of their common prefix. Each bucket can therefore
be sorted independently, materializing only ``PERIOD`` bytes per suffix.
"""

from collections.abc import Iterator

import numpy as np

from linemill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    run_offsets,
)

# Every residue modulo 64 is the difference of two elements of the cover.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 2**14

_COVER_INDEX = np.full(PERIOD, -1)
_COVER_INDEX[list(DIFFERENCE_COVER)] = range(len(DIFFERENCE_COVER))
_IN_COVER = _COVER_INDEX[np.add.outer(range(PERIOD), range(PERIOD)) % PERIOD] >= 0
_SHIFT = (_IN_COVER[:, None, :] & _IN_COVER[None, :, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts selected suffixes of a byte string."""

    def __init__(self, content: bytes, bucket_suffixes: int = BUCKET_SUFFIXES):
        self._size = len(content)
        self._bucket_suffixes = bucket_suffixes
        self._padded = content + bytes(PERIOD)
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.zeros(len(sample), np.int64)
        if content:
            self._rank_sample(sample[sample < self._size])

    def buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets. Equal 8-byte prefixes share a bucket."""
        for suffixes, tie_offsets in self._sorted_by_head(positions):
            self._break_ties(suffixes, tie_offsets)
            yield suffixes

    def prefixes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return the ``length`` bytes starting at each position."""
        num_windows = max(0, len(self._padded) - length + 1)
        return np.ndarray(num_windows, f"S{length}", self._padded, strides=(1,))[
            positions
        ]

    def _sorted_by_head(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Partition suffixes at evenly spaced splitters and sort each bucket by ``PERIOD``-byte prefix."""
        partition_keys = self.prefixes(positions, 8).view(">u8").astype(np.uint64)
        splitters = np.unique(
            np.sort(partition_keys)[self._bucket_suffixes :: self._bucket_suffixes]
        )
        bucket_ids = np.searchsorted(splitters, partition_keys).astype(
            np.min_scalar_type(len(splitters))
        )
        positions = positions[np.argsort(bucket_ids, kind="stable")]
        for suffixes in np.split(positions, np.cumsum(np.bincount(bucket_ids))[:-1]):
            sort_keys = self.prefixes(suffixes, PERIOD)
            order = np.argsort(sort_keys, kind="stable")
            yield suffixes[order], run_offsets(sort_keys[order])

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank sampled suffixes by their first ``PERIOD`` bytes, then break ties by prefix doubling."""
        num_ranked, tied_per_bucket = 0, []
        for suffixes, tie_offsets in self._sorted_by_head(sample):
            sizes = np.diff(tie_offsets)
            self._ranks[_sample_index(suffixes)] = num_ranked + np.repeat(
                tie_offsets[:-1], sizes
            )
            tied_per_bucket.append(suffixes[np.repeat(sizes > 1, sizes)])
            num_ranked += len(suffixes)

        tied = np.concatenate(tied_per_bucket)
        depth = PERIOD
        while len(tied):
            ranks = self._rank(tied)
            shifted_ranks = self._rank(tied + depth)
            order = np.lexsort((shifted_ranks, ranks))
            tied, ranks = tied[order], ranks[order]
            old_offsets = run_offsets(ranks)
            new_offsets = run_offsets(ranks, shifted_ranks[order])
            sizes = np.diff(new_offsets)
            rank_deltas = np.repeat(new_offsets[:-1], sizes) - np.repeat(
                old_offsets[:-1], np.diff(old_offsets)
            )
            self._ranks[_sample_index(tied)] = ranks + rank_deltas
            tied = tied[np.repeat(sizes > 1, sizes)]
            depth = 2 * depth

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return ranks of sample positions. They decrease past the end, so shorter suffixes sort first."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _break_ties(self, suffixes: np.ndarray, tie_offsets: np.ndarray) -> None:
        """Sort all tied runs in place with a vectorized quicksort that compares sample ranks."""
        starts = tie_offsets[:-1]
        sizes = np.diff(tie_offsets)
        rng = np.random.default_rng(0)
        while (sizes > 1).any():
            starts = starts[sizes > 1]
            sizes = sizes[sizes > 1]
            indices = expand_ranges(starts, sizes)
            tied = suffixes[indices]
            pivots = np.repeat(suffixes[starts + rng.integers(sizes)], sizes)
            shifts = _SHIFT[tied % PERIOD, pivots % PERIOD]
            signs = np.sign(self._rank(tied + shifts) - self._rank(pivots + shifts))
            partition_ids = (
                3 * offsets_to_segment_ids(lengths_to_offsets(sizes)) + signs
            )
            order = np.argsort(partition_ids, kind="stable")
            suffixes[indices] = tied[order]
            partition_offsets = run_offsets(partition_ids[order])
            starts = indices[partition_offsets[:-1]]
            sizes = np.diff(partition_offsets)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )
