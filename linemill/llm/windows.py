"""NumPy routines for near-duplicate passage detection: compact windows, voting and verification."""

import numpy as np

from linemill.llm.arrays import (
    GOLDEN_GAMMA,
    search_sorted,
    merge_intervals,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_by_load,
    expand_ranges,
    run_offsets,
    window_minima,
)
from linemill.llm.texts import shingles_of

SHINGLE_BATCH_SIZE = 2**18

# Each pass prunes more candidates that verification would reject anyway.
_SPLIT_PASSES = 3

# Below this many alignments per range, verifying them is faster than prefiltering them.
_SHIFT_COUNT_THRESHOLD = 8

# Prune matched shingles from the search once a shift matches more than this fraction of them.
_MIN_PRUNE_FRACTION = 1 / 16


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Find the nodes of each text's Cartesian tree whose subtree has at least ``width`` tokens.

    Returns each node's text index, subtree start, first and last occurrence, and inclusive subtree
    end. These nodes are exactly the sliding-window minima and include their own ancestors, so the
    rest of the tree is never built. Consecutive equal minima, as in periodic text, are merged into
    one node.
    """
    row, window_starts, window_counts, min_pos = window_minima(
        hashes, offsets[:-1], np.diff(offsets) - width + 1, width
    )
    runs = run_offsets(hashes[min_pos], row)
    run_first, run_last = runs[:-1], runs[1:] - 1
    window_ends = (window_starts + window_counts)[run_last] + width - 2
    row, window_starts, min_pos, last_pos = (
        row[run_first],
        window_starts[run_first],
        min_pos[run_first],
        min_pos[run_last],
    )

    values = hashes[min_pos] >> 32
    left_ancestor = _nearest_ancestor(values, row)
    right_ancestor = _nearest_ancestor(values[::-1], row[::-1])[::-1]
    left = np.where(left_ancestor < 0, offsets[row], last_pos[left_ancestor] + 1)
    right = (
        np.where(right_ancestor < 0, offsets[row + 1], min_pos[::-1][right_ancestor])
        - 1
    )
    return (
        row,
        np.minimum(left, window_starts),
        min_pos,
        last_pos,
        np.maximum(right, window_ends),
    )


def _nearest_ancestor(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return the index of each node's previous smaller-or-equal node in the same text, or -1."""
    nearest = np.arange(len(values)) - 1
    nearest[run_offsets(row)[:-1]] = -1
    # Append a zero sentinel so that index -1 never compares greater.
    values = np.append(values, np.zeros(1, values.dtype))
    pending = np.flatnonzero(values[nearest] > values[:-1])
    while len(pending):
        nearest[pending] = candidates = nearest[nearest[pending]]
        pending = pending.take(np.flatnonzero(values[candidates] > values[pending]))
    return nearest


def find_overlap_intervals(
    first: np.ndarray, last: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted closed intervals covered by at least ``min_count`` of the input intervals."""
    starts = np.sort(first)[min_count - 1 :]
    ends = np.sort(last)[: len(starts)]
    return starts[starts <= ends], ends[starts <= ends]


def contains_any_point(
    first: np.ndarray, last: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return a mask of the closed intervals that contain any of the sorted ``points``."""
    order = np.argsort(first)
    has_point = np.empty(len(first), bool)
    next_point = np.append(points, np.iinfo(np.int64).max)[
        np.searchsorted(points, first[order])
    ]
    has_point[order] = next_point <= last[order]
    return has_point


def find_dense_spans(
    start_counts: np.ndarray,
    end_counts: np.ndarray,
    offsets: np.ndarray,
    width: int,
    similarity: float,
    boundary_masks: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find and merge all spans of at least ``width`` shingles whose matches reach ``similarity``.

    ``start_counts`` and ``end_counts`` count the matched pairs that start and end at each shingle.
    ``boundary_masks`` restricts which shingles may start and end a span. Returns segment ids,
    starts and exclusive ends.
    """
    min_density = 2 * similarity / (1 + similarity)
    cum_starts = lengths_to_offsets(start_counts)
    cum_ends = (
        cum_starts if end_counts is start_counts else lengths_to_offsets(end_counts)
    )
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    window_counts *= np.diff(cum_ends[offsets]) >= int(min_density * width)
    window_offsets = lengths_to_offsets(window_counts)
    starts = expand_ranges(offsets[:-1], window_counts)
    # Shift each segment's scores far below the previous one's so that no span crosses segments.
    baseline = min_density * starts
    baseline += np.repeat(2.0 * (offsets[:-1] + offsets[1:]), window_counts)
    # Matches inside a span = matches ending before its end - matches starting before its start.
    start_scores = cum_starts[starts] - baseline
    end_scores = cum_ends[width:][starts] - baseline
    end_scores -= min_density * width - 1e-6
    if boundary_masks:
        (
            start_scores[~boundary_masks[0][starts]],
            end_scores[~boundary_masks[1][starts + width - 1]],
        ) = (np.inf, -np.inf)
    # A window is in a span if the best start at or before it and the best end at or after it form one.
    in_span = (
        np.fmin.accumulate(start_scores) <= np.fmax.accumulate(end_scores[::-1])[::-1]
    )
    runs = np.union1d(run_offsets(in_span), window_offsets)
    first = runs[:-1][in_span[runs[:-1]]]
    stop = runs[1:][in_span[runs[:-1]]]
    segment = np.searchsorted(window_offsets, first, "right") - 1
    return merge_intervals(segment, starts[first], starts[stop - 1] + width)


def trim_ranges(
    mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Trim each half-open range to its first and last true position in ``mask``.

    Every range must contain at least one true position.
    """
    positions = np.flatnonzero(mask)
    return (
        positions[np.searchsorted(positions, starts)],
        positions[np.searchsorted(positions, ends) - 1] + 1,
    )


def find_candidate_spans(
    positions: np.ndarray, width: int, similarity: float
) -> np.ndarray:
    """Return the starts and exclusive ends of duplicate spans, assuming all given shingles match.

    ``positions`` must be sorted, with the text index packed into the upper 32 bits.
    """
    text_offsets = run_offsets(positions >> 32)
    origins = positions[text_offsets[:-1]]
    lengths = positions[text_offsets[1:] - 1] - origins + width
    spans = [np.empty((2, 0), np.int64)]
    for batch in split_by_load(lengths, SHINGLE_BATCH_SIZE):
        offsets = lengths_to_offsets(lengths[batch])
        bounds = text_offsets[batch.start : batch.stop + 1]
        shifts = origins[batch] - offsets[:-1]
        is_matched = np.zeros(offsets[-1], bool)
        is_matched[
            positions[bounds[0] : bounds[-1]] - np.repeat(shifts, np.diff(bounds))
        ] = True
        segment, starts, ends = find_dense_spans(
            is_matched, is_matched, offsets, width, similarity
        )
        spans.append(np.stack(trim_ranges(is_matched, starts, ends)) + shifts[segment])
    return np.hstack(spans)


def find_dense_clusters(
    segment: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    cum_targets: np.ndarray,
    width: int,
    similarity: float,
) -> np.ndarray:
    """Return the first run of each cluster that could contain a duplicate with a target shingle.

    Shingle runs must be sorted within each segment, and ``cum_targets`` is the cumulative count of
    target shingles. A cluster is split at any gap too large for all its shingles to compensate
    for, so each span from :func:`find_candidate_spans` falls within a single cluster.
    """
    min_density = 2 * similarity / (1 + similarity)
    runs = np.arange(len(segment))
    offsets = run_offsets(segment)
    for _ in range(_SPLIT_PASSES):
        cluster = offsets_to_segment_ids(offsets)
        cluster_sizes = np.diff(lengths_to_offsets(lengths[runs])[offsets])
        is_boundary = np.ones(len(runs) + 1, bool)
        gaps = starts[runs[1:]] - (starts[runs[:-1]] + lengths[runs[:-1]])
        is_boundary[1:-1] = (
            gaps > cluster_sizes[cluster[1:]] * (1 / min_density - 1) + 1
        )
        is_boundary[offsets] = True
        offsets = np.flatnonzero(is_boundary)
        first = runs[offsets[:-1]]
        last = runs[offsets[1:] - 1]
        is_candidate = (
            np.diff(lengths_to_offsets(lengths[runs])[offsets])
            >= min_density * width - 1e-6
        )
        is_candidate &= (
            cum_targets[starts[last] + lengths[last]] > cum_targets[starts[first]]
        )
        runs = runs[is_candidate.repeat(np.diff(offsets))]
        offsets = lengths_to_offsets(np.diff(offsets)[is_candidate])
    return runs[offsets[:-1]]


def count_prior_occurrences(hashes: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each hash within its segment. Segment ids must be sorted."""
    # Two unstable sorts are much faster than one stable sort.
    order = np.argsort(hashes)
    counts = np.empty(len(hashes), np.int32)
    order = (
        np.sort((offsets_to_segment_ids(run_offsets(hashes[order])) << 32) + order)
        & 0xFFFFFFFF
    )
    counts[order] = expand_ranges(
        0, np.diff(run_offsets(hashes[order], segment[order]))
    )
    return counts


def _lookup_sorted(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``sorted_hashes``, or -1 if it is absent.

    Consecutive duplicates are looked up once, and lookups run in sorted order for cache locality.
    """
    runs = run_offsets(hashes)
    hashes = hashes[runs[:-1]]
    order = np.argsort(hashes)
    indices = np.empty(len(hashes), np.int64)
    positions, found = search_sorted(sorted_hashes, hashes[order])
    indices[order] = np.where(found, positions, -1)
    return indices.repeat(np.diff(runs))


def find_candidate_alignments(
    query_shingles: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    sources: tuple[np.ndarray, np.ndarray],
    source_ids: np.ndarray,
    cum_targets: np.ndarray,
    width: int,
    similarity: float,
) -> np.ndarray:
    """Find every alignment at which a span of a query shingle range could duplicate its source.

    ``sources`` holds the source shingles and their offsets. A span must contain a target shingle;
    ``cum_targets`` is their cumulative count. Returns the range index, the span's start and
    exclusive end, and the query position aligned with the source's first shingle.
    """
    source_row = offsets_to_segment_ids(sources[1])
    source_keys = sources[0] + source_row.view(np.uint64)
    runs = run_offsets(source_keys, source_row)
    order = np.argsort(source_keys[runs[:-1]])
    run_starts = runs[order]
    run_lengths = np.diff(runs)[order]
    group_offsets = run_offsets(source_keys[run_starts])
    distinct_keys = source_keys[run_starts[group_offsets[:-1]]]
    key_counts = np.diff(lengths_to_offsets(run_lengths)[group_offsets])
    origin_shifts = len(source_keys) - (run_starts - sources[1][source_row[run_starts]])
    runs_per_key = np.diff(group_offsets)

    alignments = [np.empty((4, 0), np.int64)]
    min_matches = 2 * width * similarity / (1 + similarity) - 1e-6
    for batch in split_by_load(ends - starts, SHINGLE_BATCH_SIZE):
        lengths = ends[batch] - starts[batch]
        positions = expand_ranges(
            (np.arange(len(lengths)) << 32) + starts[batch], lengths
        )
        query_keys = query_shingles[positions & 0xFFFFFFFF] + source_ids[batch].astype(
            np.uint64
        ).repeat(lengths)
        group = _lookup_sorted(distinct_keys, query_keys)
        positions = positions[group >= 0]
        group = group[group >= 0]
        packed_spans = find_candidate_spans(positions, width, similarity)
        first, stop = packed_spans[
            :, np.diff(cum_targets[packed_spans % 2**32], axis=0)[0] > 0
        ]
        spans = np.stack([(first >> 32) + batch.start, first % 2**32, stop % 2**32])

        low, high = np.searchsorted(positions, [first, stop])
        segment = offsets_to_segment_ids(lengths_to_offsets(high - low))
        hit_idx = expand_ranges(low, high - low)
        positions = positions[hit_idx] & 0xFFFFFFFF
        group = group[hit_idx]
        runs = run_offsets(segment, group, positions - hit_idx)
        segment = segment[runs[:-1]]
        group = group[runs[:-1]]
        positions = positions[runs[:-1]]
        lengths = np.diff(runs)
        segment_groups, inverse = np.unique(
            (segment << 32) + group, return_inverse=True
        )
        max_matches = np.minimum(
            np.bincount(inverse, lengths), key_counts[segment_groups & 0xFFFFFFFF]
        )
        fanout = (
            runs_per_key[group]
            * (np.bincount(segment_groups >> 32, max_matches) >= min_matches)[segment]
        )
        origin_intervals = np.empty((3, 0), np.int64)
        for run_batch in split_by_load(fanout, SHINGLE_BATCH_SIZE):
            query_run = np.arange(run_batch.start, run_batch.stop).repeat(
                fanout[run_batch]
            )
            source_run = expand_ranges(
                group_offsets[group[run_batch]], fanout[run_batch]
            )
            origin = positions[query_run] + origin_shifts[source_run]
            new_intervals = (
                segment[query_run],
                origin - run_lengths[source_run] + 1,
                origin + lengths[query_run],
            )
            origin_intervals = merge_intervals(
                *map(np.append, origin_intervals, new_intervals)
            )
        segment, first, stop = origin_intervals
        origins = expand_ranges(first - len(source_keys), stop - first)
        alignments.append(np.vstack([spans[:, segment.repeat(stop - first)], origins]))
    return np.hstack(alignments)


def prefilter_alignments(
    query: tuple[np.ndarray, ...],
    source: tuple[np.ndarray, ...],
    alignments: tuple[np.ndarray, ...],
    shingle_size: int,
    width: int,
    similarity: float,
) -> np.ndarray:
    """Return a mask excluding alignments near which :func:`find_similar_spans` cannot find a match.

    ``query`` and ``source`` are each (words, word offsets, shingles, shingle offsets). An alignment
    consists of a query text, a source text, a word range and an origin; alignments that differ only
    in origin must be adjacent. A periodic range has one per shift, and these are checked as a group.
    """
    *range_columns, _ = alignments
    group_offsets = run_offsets(*range_columns)
    is_candidate = np.diff(group_offsets) < _SHIFT_COUNT_THRESHOLD
    large_groups = np.flatnonzero(~is_candidate)
    query_row, source_row, starts, ends = (
        column[group_offsets[large_groups]] for column in range_columns
    )
    starts = np.maximum(starts - width + 1, 0)
    ends = np.minimum(ends + width - 1, np.diff(query[1])[query_row])
    lengths = np.diff(source[1])[source_row]
    for batch in split_by_load(ends - starts + lengths, SHINGLE_BATCH_SIZE):
        query_ranges = np.stack([query_row[batch], starts[batch], ends[batch]])
        source_ranges = np.stack(
            [source_row[batch], np.zeros_like(lengths[batch]), lengths[batch]]
        )
        candidate_idx = _prefilter_range_pairs(
            query, source, query_ranges, source_ranges, shingle_size, width, similarity
        )
        is_candidate[large_groups[batch][candidate_idx]] = True
    return is_candidate.repeat(np.diff(group_offsets))


def _prefilter_range_pairs(
    query: tuple[np.ndarray, ...],
    source: tuple[np.ndarray, ...],
    query_ranges: np.ndarray,
    source_ranges: np.ndarray,
    shingle_size: int,
    width: int,
    similarity: float,
) -> np.ndarray:
    """Return the indices of the word range pairs that could share a duplicate span.

    Each range is a text index, a start and an exclusive end.
    """

    def extract_keys(values, offsets, spans, end_trim):
        starts = np.maximum(spans[1], 0)
        lengths = np.maximum(
            np.minimum(spans[2] - end_trim, np.diff(offsets)[spans[0]]) - starts, 0
        )
        segment = offsets_to_segment_ids(lengths_to_offsets(lengths))
        positions = expand_ranges(starts, lengths)
        return (
            segment,
            positions,
            values[offsets[spans[0]].repeat(lengths) + positions]
            + segment.view(np.uint64),
        )

    def narrow_spans(spans, shingles, other_shingles):
        segment, positions, keys = shingles
        is_shared = _lookup_sorted(np.sort(other_shingles[2]), keys) >= 0
        first, stop = find_candidate_spans(
            ((segment << 32) + positions)[is_shared], width, similarity
        )
        segment = first >> 32
        return segment, np.stack(
            [spans[0, segment], first % 2**32, stop % 2**32 + shingle_size - 1]
        )

    # Matches must be dense on both sides, so each side can be used to narrow the other.
    min_density = 2 * similarity / (1 + similarity)
    overlap = shingle_size - 1
    pair_idx, source_ranges = narrow_spans(
        source_ranges,
        extract_keys(*source[2:], source_ranges, overlap),
        extract_keys(*query[2:], query_ranges, overlap),
    )
    candidates = [pair_idx[:0]]
    for batch in split_by_load(
        (query_ranges[2] - query_ranges[1])[pair_idx], SHINGLE_BATCH_SIZE
    ):
        query_spans = query_ranges[:, pair_idx[batch]]
        source_spans = source_ranges[:, batch]
        source_keys = extract_keys(*source[2:], source_spans, overlap)
        source_idx, query_spans = narrow_spans(
            query_spans, extract_keys(*query[2:], query_spans, overlap), source_keys
        )
        id_deltas = (source_idx - np.arange(len(source_idx))).astype(np.uint64)
        segment, _, keys = extract_keys(*query[2:], query_spans, overlap)
        source_keys = np.sort(source_keys[2])
        query_keys = keys + id_deltas[segment]
        source_counts = np.searchsorted(
            source_keys, query_keys, "right"
        ) - np.searchsorted(source_keys, query_keys)
        max_matches = np.bincount(
            segment,
            count_prior_occurrences(keys, segment) < source_counts,
            len(source_idx),
        )

        # A span shorter than a window needs a matching word just beyond one of its boundaries.
        margin = int(width * (1 / min_density - 1)) + 1
        is_long_enough = query_spans[2] - query_spans[1] >= width + overlap
        context_keys = np.sort(
            extract_keys(*source[:2], source_spans + [[0], [-margin], [margin]], 0)[2]
        )
        for start in (query_spans[1] - margin, query_spans[2]):
            segment, _, keys = extract_keys(
                *query[:2], np.stack([query_spans[0], start, start + margin]), 0
            )
            is_long_enough[
                segment[search_sorted(context_keys, keys + id_deltas[segment])[1]]
            ] = True
        candidates.append(
            pair_idx[batch][
                source_idx[is_long_enough & (max_matches >= min_density * width - 1e-6)]
            ]
        )
    return np.concatenate(candidates)


def find_similar_spans(
    query_words: np.ndarray,
    source_words: np.ndarray,
    word_offsets: np.ndarray,
    shingle_size: int,
    width: int,
    similarity: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find near-duplicate spans in aligned segments of word hashes.

    Spans of at least ``width`` shingles that reach ``similarity`` are merged and trimmed to their
    matched shingles. A span that ends up shorter than a window is kept only if matching words
    beyond an edit near its boundary make up the length. Every segment must have at least
    ``shingle_size`` words. Returns each span's segment id, first word and exclusive end.
    """
    query_shingles, offsets = shingles_of(query_words, word_offsets, shingle_size)
    source_shingles, _ = shingles_of(source_words, word_offsets, shingle_size)
    is_matched, start_counts, end_counts = _match_shingles(
        query_shingles, source_shingles, offsets, width - 1
    )
    segment, starts, ends = find_dense_spans(
        start_counts, end_counts, offsets, width, similarity
    )
    first, stop = trim_ranges(is_matched, starts, ends)
    is_long_enough = stop - first >= width
    spans = np.stack([segment, first, stop])[:, is_long_enough]
    if not is_long_enough.all():
        retry_segments = np.unique(segment[~is_long_enough])
        lengths = np.diff(offsets)[retry_segments]
        shingle_pos = expand_ranges(offsets[retry_segments], lengths)
        word_pos = expand_ranges(word_offsets[retry_segments], lengths)
        boundary_masks = tuple(
            is_matched[shingle_pos] | (query_words[pos] == source_words[pos])
            for pos in (word_pos, word_pos + shingle_size - 1)
        )
        retry_offsets = lengths_to_offsets(lengths)
        retry_idx, *extended_spans = find_dense_spans(
            start_counts[shingle_pos],
            end_counts[shingle_pos],
            retry_offsets,
            width,
            similarity,
            boundary_masks,
        )
        extended_spans = np.vstack(
            [
                retry_segments[retry_idx],
                np.stack(extended_spans)
                + offsets[retry_segments[retry_idx]]
                - retry_offsets[retry_idx],
            ]
        )
        spans = np.hstack(
            [
                spans,
                extended_spans[
                    :,
                    ~is_long_enough[
                        np.searchsorted(starts, extended_spans[1], "right") - 1
                    ],
                ],
            ]
        )
    segment, first, stop = spans[:, np.argsort(spans[1])]
    return segment, first - offsets[segment], stop - offsets[segment] + shingle_size - 1


def _approx_intersection_masks(
    query: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask per side of the hashes also on the other side, with a few false positives."""
    bits = len(query).bit_length() + 3
    query, source = (
        (hashes >> (64 - bits)).view(np.int64) for hashes in (query, source)
    )
    buckets = np.zeros(2**bits, np.int8)
    buckets[source] = 1
    is_shared = buckets[query] > 0
    buckets[query[is_shared]] = 2
    return is_shared, buckets[source] == 2


def _match_shingles(
    query: np.ndarray, source: np.ndarray, offsets: np.ndarray, max_shift: int
) -> tuple:
    """Return a mask of matched query shingles and per-position counts of match starts and ends.

    Equal shingles are matched one-to-one: first those at the same position, then those shifted by
    up to ``max_shift`` positions by inserted or deleted words.
    """
    is_matched = query == source
    unmatched_pos = np.flatnonzero(~is_matched)
    start_counts = is_matched.astype(np.int8)
    end_counts = is_matched.astype(np.int8)
    segment_salt = (
        offsets_to_segment_ids(np.searchsorted(unmatched_pos, offsets)).view(np.uint64)
        * GOLDEN_GAMMA
    )
    query = query[unmatched_pos] + segment_salt
    source = source[unmatched_pos] + segment_salt
    query_idx, source_idx = map(
        np.flatnonzero, _approx_intersection_masks(query, source)
    )
    unmatched_pos, query, source_pos, source = (
        unmatched_pos[query_idx],
        query[query_idx],
        unmatched_pos[source_idx],
        source[source_idx],
    )
    unmatched_source = np.zeros(len(is_matched) + 2 * max_shift, np.uint64)
    unmatched_source[source_pos + max_shift] = source

    # Probe only in the directions that have an equal shingle within max_shift.
    source_keys = np.sort((source >> 33 << 32).view(np.int64) + source_pos)
    query_keys = (query >> 33 << 32).view(np.int64) + unmatched_pos
    next_idx = np.searchsorted(source_keys, query_keys)
    probes = {}
    for direction, nearest in ((1, next_idx), (-1, next_idx - 1)):
        in_range = (
            np.abs(source_keys.take(nearest, mode="clip") - query_keys) <= max_shift
        )
        probes[direction] = unmatched_pos[in_range], query[in_range]
    shifts = np.zeros(len(is_matched), np.min_scalar_type(-max_shift - 1))
    for distance in range(1, max_shift + 1):
        for direction, (probe_pos, hashes) in probes.items():
            shifted_source = unmatched_source[max_shift + direction * distance :]
            hit_pos = probe_pos[shifted_source.take(probe_pos) == hashes]
            if not len(hit_pos):
                continue
            num_hits = len(hit_pos)
            hit_pos = hit_pos[~is_matched.take(hit_pos)]
            is_matched[hit_pos], shifted_source[hit_pos], shifts[hit_pos] = (
                True,
                0,
                direction * distance,
            )
            if num_hits > len(probe_pos) * _MIN_PRUNE_FRACTION:
                is_pending = ~is_matched.take(probe_pos)
                probes[direction] = probe_pos[is_pending], hashes[is_pending]
    shifted_pos = unmatched_pos[is_matched[unmatched_pos]]
    np.add.at(
        start_counts, shifted_pos + np.minimum(shifts[shifted_pos], 0), np.int8(1)
    )
    np.add.at(end_counts, shifted_pos + np.maximum(shifts[shifted_pos], 0), np.int8(1))
    return is_matched, start_counts, end_counts
