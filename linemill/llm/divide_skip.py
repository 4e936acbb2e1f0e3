"""T-occurrence search in one shard of an inverted index (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import numpy as np

from linemill.llm.arrays import search_sorted, split_by_load, expand_ranges

# Cost of a binary search relative to a heap operation; determines how many lists count as long.
_PROBE_COST = 0.0085

# Number of consecutive member IDs that the merge counts in one batch after each skip.
_STRIDE = 128

_PROBES_AT_ONCE = 2**18


class InvertedLists:
    """Sorted posting lists of zero-based member IDs, each keyed by a 64-bit name."""

    def __init__(self, names: np.ndarray, members: np.ndarray, member_count: int):
        self._names, list_indices = np.unique(names, return_inverse=True)
        self._width = member_count + 1
        self._postings = np.sort(list_indices * self._width + members)
        self._members = self._postings % self._width
        self._member_list = self._members.tolist()

    def search(
        self,
        names: np.ndarray,
        weights: np.ndarray,
        threshold: int,
        member_range: range,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members in ``member_range`` that reach ``threshold``, and their total weights.

        A member's total is the summed weight of the named lists that contain it. DivideSkip defers
        the longest lists, keeping their combined weight below ``threshold``. Every match must then
        reach the remaining weight on the short lists, and only those candidates are looked up in
        the long lists.
        """
        list_indices, is_indexed = search_sorted(self._names, names)
        bases = list_indices[is_indexed] * self._width
        weights = weights[is_indexed]
        starts = np.searchsorted(self._postings, bases + member_range.start)
        ends = np.searchsorted(self._postings, bases + member_range.stop)
        order = np.argsort(starts - ends)[: np.count_nonzero(ends > starts)]
        cum_weights = np.cumsum(weights[order])
        if not len(order) or cum_weights[-1] < threshold:
            return order[:0], cum_weights[:0]

        max_length = ends[order[0]] - starts[order[0]]
        max_long_weight = min(
            threshold - 1, threshold / (_PROBE_COST * math.log2(max_length) + 1)
        )
        long, short = np.split(
            order, [np.searchsorted(cum_weights, max_long_weight, "right")]
        )
        remainder = threshold - weights[long].sum()
        candidates, totals = self._merge_skip(
            starts[short], ends[short], weights[short], remainder
        )
        for chunk in split_by_load(
            np.full(len(long), len(candidates)), _PROBES_AT_ONCE
        ):
            is_present = search_sorted(
                self._postings, bases[long[chunk], None] + candidates
            )[1]
            totals += weights[long[chunk]] @ is_present
        return candidates[totals >= threshold], totals[totals >= threshold]

    def _merge_skip(
        self, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge posting lists with a heap, skipping members that cannot reach ``threshold``."""
        members = self._member_list
        cursors = zip(starts.tolist(), ends.tolist(), weights.tolist())
        heap = [(members[pos], pos, end, weight) for pos, end, weight in cursors]
        heapify(heap)
        matches = [np.empty(0, np.int64)]
        totals = [np.empty(0, np.int64)]
        while True:
            popped, popped_weight = [], 0
            while heap and popped_weight < threshold:
                popped.append(heappop(heap))
                popped_weight += popped[-1][3]
            if popped_weight < threshold:
                return np.concatenate(matches), np.concatenate(totals)
            # Smaller IDs occur only in lists popped earlier, whose weight is below the threshold.
            pivot = popped[-1][0]
            while heap and heap[0][0] < pivot + _STRIDE:
                popped.append(heappop(heap))

            spans = []
            for _, pos, end, weight in popped:
                pos = bisect_left(members, pivot, pos, end)
                stop = bisect_left(members, pivot + _STRIDE, pos, end)
                spans.append((pos, stop - pos, weight))
                if stop < end:
                    heappush(heap, (members[stop], stop, end, weight))
            span_starts, lengths, span_weights = np.array(spans).T
            relative_ids = self._members[expand_ranges(span_starts, lengths)] - pivot
            counts = np.bincount(relative_ids, np.repeat(span_weights, lengths)).astype(
                np.int64
            )
            matches.append(pivot + np.flatnonzero(counts >= threshold))
            totals.append(counts[counts >= threshold])
