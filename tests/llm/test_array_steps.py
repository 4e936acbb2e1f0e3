"""Test the array operations that run inside tasks against naive references on generated input."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm import suffix_sort
from linemill.llm.arrays import (
    merge_intervals,
    mix64,
    lengths_to_offsets,
    window_minima,
)
from linemill.llm.divide_skip import InvertedLists
from linemill.llm.passages import compact_windows
from linemill.llm.texts import Texts, Words
from tests.llm import brute_force

hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def has_same_equality_pattern(hashes, values):
    """Return whether two hashes are equal if and only if their values are equal."""
    pairs = set(zip(hashes.tolist(), values, strict=True))
    return len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("aAé\0 \n ", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashes_uniquely_identify_shingles(texts, size):
    hashes, offsets = Words.of(Texts.of(pa.array(texts, pa.string()))).shingles(size)
    shingles = [
        brute_force.extract_shingles(brute_force.split_words(text), size)
        for text in texts
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingles))
    assert has_same_equality_pattern(hashes, sum(shingles, []))


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 5), max_size=20), min_size=1), st.integers(1, 7)
)
def test_window_minima_maps_each_window_to_its_leftmost_minimum(segments, width):
    values = sum(segments, [])
    offsets = lengths_to_offsets(list(map(len, segments)))
    counts = np.diff(offsets) - width + 1
    runs = window_minima(np.array(values, np.uint64) << 32, offsets[:-1], counts, width)
    actual = [
        (row, first + step, pos)
        for row, first, n, pos in zip(*runs)
        for step in range(n)
    ]
    assert actual == [
        (row, start, start + np.argmin(values[start : start + width]))
        for row, count in enumerate(counts)
        for start in range(offsets[row], offsets[row] + count)
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 150), min_size=1, max_size=4), st.integers(1, 12))
def test_compact_windows_match_wide_cartesian_tree_nodes(lengths, width):
    offsets = lengths_to_offsets(lengths)
    hashes = mix64(np.arange(offsets[-1]) + width)
    _, left, min_pos, _, right = compact_windows(hashes, offsets, width)
    trees = (
        brute_force.compact_windows(hashes.tolist(), width, start, end - 1)
        for start, end in zip(offsets, offsets[1:])
    )
    assert list(zip(left, min_pos, right)) == sum(trees, [])


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    groups, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_intervals(groups, starts, starts + lengths)))
    points = {
        (group, i)
        for group, start, size in intervals
        for i in range(start, start + size)
    }
    assert sorted(points) == [
        (group, i) for group, start, end in merged for i in range(start, end)
    ]
    assert not any((group, end) in points for group, _, end in merged)


def test_difference_cover_generates_every_residue():
    cover = suffix_sort.DIFFERENCE_COVER
    differences = {(a - b) % suffix_sort.PERIOD for a in cover for b in cover}
    assert len(differences) == suffix_sort.PERIOD


@hypothesis_settings
@given(
    st.lists(st.tuples(st.text("ab\0", max_size=5), st.integers(1, 120)), max_size=4)
)
def test_sorts_suffixes_with_long_common_prefixes(runs):
    content = "".join(pattern * count for pattern, count in runs).encode() * 2
    sorter = suffix_sort.SuffixSorter(content, bucket_suffixes=50)
    actual = np.concatenate(list(sorter.buckets(np.arange(len(content)))))
    assert actual.tolist() == sorted(
        range(len(content)), key=lambda start: content[start:]
    )


@hypothesis_settings
@given(st.integers(0, 2**30), st.integers(1, 40))
def test_divide_skip_finds_exactly_the_members_meeting_the_threshold(seed, threshold):
    rng = np.random.default_rng(seed)
    keys, members = np.nonzero(rng.random((15, 400)) < rng.random((15, 1)) ** 3)
    weights = rng.integers(1, 8, 17)
    member_range = range(*sorted(rng.integers(0, 401, 2)))
    totals = Counter()
    for key, member in zip(keys, members):
        totals[member] += weights[key] * (member in member_range)
    actual = InvertedLists(keys, members, 400).search(
        np.arange(17), weights, threshold, member_range
    )
    assert dict(zip(*actual)) == {
        member: total for member, total in totals.items() if total >= threshold
    }
