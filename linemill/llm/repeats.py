"""Exact substring deduplication using a suffix array built one bucket at a time.

Suffixes are sharded by their anchor (minimizer): the short substring with the smallest hash in
their first ``length`` bytes. Suffixes that share those bytes are therefore co-located. Consecutive
suffixes usually share an anchor, so they are shuffled together as one contiguous range of text,
called a stretch. Each shard sorts its suffixes with a difference cover and finds repeats by
comparing adjacent entries in the suffix array.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size, xxhash64

from linemill.llm.arrays import (
    GOLDEN_GAMMA,
    merge_intervals,
    mix64,
    split_by_load,
    find_member_indices,
    expand_ranges,
    run_offsets,
    segment_sums,
    window_minima,
)
from linemill.llm.corpus import Corpus, save_for_join
from linemill.llm.parcels import (
    HashedRecords,
    bucket_bytes,
    bucket_count,
    deal,
    apply_per_bucket,
    apply_per_document,
)
from linemill.llm.spans import (
    SPAN_BYTES,
    SPANS_TYPE,
    spans_or_empty,
    span_lists,
    without_spans,
)
from linemill.llm.suffix_sort import SuffixSorter
from linemill.llm.tasks import BATCH_BYTES, columns, map_texts
from linemill.llm.texts import Texts
from linemill.sinks.workspace import Workspace

MIN_LENGTH = 16

# Limits the broadcast of hot anchors to 8 MB.
MAX_HOT_ANCHORS = 2**20

# With overlap and per-record overhead, stretches take about four times as many bytes as the text.
_STRETCH_BYTES_PER_TEXT_BYTE = 4
_MAX_STRETCH_SUFFIXES = 1024

# Approximate sample size per hot anchor. Hot anchors only affect partitioning, not the result.
_SAMPLED_BYTES_PER_HOT_ANCHOR = 2**14

_REFINE_BATCH_SIZE = 2**14
_SORT_BATCH_BYTES = 2**21


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return ``doc_id, n_bytes``, the removed byte ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs
    at another position in any row, including overlapping positions. Every occurrence is removed,
    even the first, so duplicate rows become empty unless they are shorter than ``length``. Null text
    is treated as empty. ``kept`` is binary because a span may end inside a character. Hashes are
    only used for partitioning; matches are verified by comparing bytes.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    spark = docs.sparkSession
    workspace = Workspace(spark, "repeats")
    corpus = Corpus.of(docs, workspace)
    binary_docs = corpus.texts.withColumn("text", expr("binary(coalesce(text, ''))"))
    segments = _split_into_segments(binary_docs, length)
    hot_anchors = spark.sparkContext.broadcast(_find_hot_anchors(segments, length))

    stretches = deal(
        segments,
        lambda batch: _split_by_anchor(
            batch, length, _anchor_widths(length), hot_anchors.value
        ),
        _deduplicate_and_route,
        bucket_count(spark, corpus.text_bytes * _STRETCH_BYTES_PER_TEXT_BYTE),
    )
    schema = "key long, start long, end long"
    ranges = apply_per_bucket(
        stretches, partial(_find_repeated_ranges, length=length), schema
    )
    spans = apply_per_document(
        ranges,
        _merge_ranges_by_key,
        f"key long, spans {SPANS_TYPE}",
        corpus.text_bytes / 2,
    )
    spans = save_for_join(spans, workspace, size("spans") * SPAN_BYTES)
    return (
        binary_docs.join(spans, "key", "left")
        .withColumn("spans", spans_or_empty(col("spans")))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            without_spans(col("text"), col("spans")).alias("kept"),
        )
    )


def _split_into_segments(binary_docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping ``key, start, text`` segments that cover each suffix once."""
    starts_sql = f"sequence(0, length(text) - {length}, {BATCH_BYTES})"
    segment_sql = f"struct(at AS start, substring(text, at + 1, {BATCH_BYTES + length - 1}) AS text)"
    eligible_docs = binary_docs.filter(F.length("text") >= length)
    return eligible_docs.selectExpr(
        "key", f"inline(transform({starts_sql}, at -> {segment_sql}))"
    )


def _anchor_widths(length: int) -> tuple[int, ...]:
    """Return the anchor widths. A hot anchor falls back to the next width, up to the full prefix."""
    return max(8, length // 8), 5 * length // 8, length


def _split_by_anchor(
    segments: pa.RecordBatch | pa.Table,
    length: int,
    widths: tuple[int, ...],
    hot_anchors: np.ndarray,
) -> pa.Table:
    """Split segments where the anchor changes. ``periodic`` flags stretches whose anchor recurs."""
    texts = Texts.of(segments["text"])
    width = widths[0]
    row_ids, positions, counts, anchor_positions = window_minima(
        texts.octets * GOLDEN_GAMMA,
        texts.offsets[:-1],
        texts.lengths - length + 1,
        length - width + 1,
    )
    hashes = texts.hashes(anchor_positions, np.full(len(anchor_positions), width))
    runs = run_offsets(
        hashes, row_ids, (positions - texts.offsets[row_ids]) // _MAX_STRETCH_SUFFIXES
    )
    counts = segment_sums(counts, runs)
    row_ids = row_ids[runs[:-1]]
    positions = positions[runs[:-1]]
    hashes = hashes[runs[:-1]]
    keys, starts = columns(segments, "key", "start")
    stretches = pa.table(
        {
            "anchor": hashes.view(np.int64),
            "key": keys[row_ids],
            "start": (starts[row_ids] + positions - texts.offsets[row_ids]).astype(
                np.int32
            ),
            "suffixes": counts.astype(np.int32),
            "periodic": np.diff(runs) > 1,
            "copied": np.zeros(len(row_ids), bool),
            "text": pa.array(
                texts.pieces(positions, positions + counts + length - 1), pa.binary()
            ),
        }
    )
    hot_indices = find_member_indices(hashes, hot_anchors)
    if len(widths) == 1 or not len(hot_indices):
        return stretches
    hot_batches = (
        stretches.take(hot_indices[chunk])
        for chunk in split_by_load(counts[hot_indices], _REFINE_BATCH_SIZE)
    )
    refined = (
        _deduplicate_stretches(_split_by_anchor(batch, length, widths[1:], hot_anchors))
        for batch in hot_batches
    )
    return pa.concat_tables(
        [stretches.take(np.delete(np.arange(len(row_ids)), hot_indices)), *refined]
    )


def _find_hot_anchors(segments: DataFrame, length: int) -> np.ndarray:
    """Return the sorted hashes of anchors whose distinct stretches would cause shard skew."""
    threshold_bytes = bucket_bytes(segments.sparkSession) // 8
    sample_interval = max(1, threshold_bytes // _SAMPLED_BYTES_PER_HOT_ANCHOR)
    no_hot_anchors = np.empty(0, np.uint64)

    def measure_stretches(batch):
        widths = _anchor_widths(length)[:-1]
        stretches = pa.concat_tables(
            _split_by_anchor(batch, length, (width,), no_hot_anchors)
            for width in widths
        )
        texts = Texts.of(stretches["text"])
        content_hashes = texts.hashes(texts.offsets[:-1], texts.lengths).view(np.int64)
        return pa.table(
            {
                "anchor": stretches["anchor"],
                "content": content_hashes,
                "bytes": texts.lengths,
            }
        )

    sample = segments.filter(xxhash64("key", "start") % sample_interval == 0)
    hot_anchors = (
        map_texts(sample, measure_stretches, "anchor long, content long, bytes long")
        .distinct()
        .groupBy("anchor")
        .agg((F.sum("bytes") * sample_interval).alias("bytes"))
        .filter(col("bytes") > threshold_bytes)
        .orderBy(desc("bytes"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(
        np.array([row.anchor for row in hot_anchors.collect()], np.int64).view(
            np.uint64
        )
    )


def _deduplicate_stretches(stretches: pa.Table) -> pa.Table:
    """Deduplicate stretches by text, setting ``copied`` on those that had duplicates.

    The duplicates are known repeats, so their text is nulled and their ranges merged per document.
    """
    without_text = stretches.filter(stretches["text"].is_null())
    stretches = stretches.drop_null()
    text_ids = stretches["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        text_ids, return_index=True, return_counts=True
    )
    is_copied = columns(stretches, "copied")[0][first_indices] | (counts > 1)
    distinct = stretches.take(first_indices)
    distinct = distinct.set_column(
        distinct.column_names.index("copied"), "copied", [is_copied]
    )

    duplicates = pa.concat_tables(
        [
            without_text,
            stretches.take(np.delete(np.arange(len(text_ids)), first_indices)),
        ]
    )
    keys, starts, suffix_counts = columns(duplicates, "key", "start", "suffixes")
    keys, row_ids = np.unique(keys, return_inverse=True)
    row_ids, starts, ends = merge_intervals(row_ids, starts, starts + suffix_counts)
    all_true = np.ones(len(row_ids), bool)
    merged = {
        # These rows need no further comparison, so they can go to any shard.
        "anchor": keys[row_ids] + starts,
        "key": keys[row_ids],
        "start": starts,
        "suffixes": ends - starts,
        "periodic": ~all_true,
        "copied": all_true,
        "text": pa.nulls(len(row_ids)),
    }
    return pa.concat_tables([distinct, pa.table(merged, schema=distinct.schema)])


def _deduplicate_and_route(stretches: pa.Table) -> HashedRecords:
    stretches = _deduplicate_stretches(stretches)
    return mix64(*columns(stretches, "anchor")), stretches


def _find_repeated_ranges(shard: pa.Table, length: int) -> pa.Table:
    """Return the ``key, start, end`` byte ranges covered by a shard's repeated substrings."""
    shard = _deduplicate_stretches(shard)
    keys, starts, suffix_counts = columns(
        shard.filter(shard["copied"]), "key", "start", "suffixes"
    )
    ranges = [(keys, starts, starts + suffix_counts + length - 1)]

    # Skip anchors that occur at only one position, since they cannot be part of a repeat.
    shard = shard.drop_null()
    anchors, is_periodic = columns(shard, "anchor", "periodic")
    order = np.argsort(anchors)
    group_sizes = np.diff(run_offsets(anchors[order]))
    candidates = shard.take(
        order[np.repeat(group_sizes > 1, group_sizes) | is_periodic[order]]
    )
    group_offsets = run_offsets(*columns(candidates, "anchor"))
    group_bytes = segment_sums(
        columns(candidates, "suffixes")[0].astype(np.int64) + length - 1, group_offsets
    )
    for chunk in split_by_load(group_bytes, _SORT_BATCH_BYTES):
        ranges.append(
            _sort_and_compare(
                candidates[group_offsets[chunk.start] : group_offsets[chunk.stop]],
                length,
            )
        )
    result_columns = (
        np.concatenate(column).astype(np.int64) for column in zip(*ranges)
    )
    return pa.table(dict(zip(("key", "start", "end"), result_columns)))


def _sort_and_compare(stretches: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """Sort the suffixes and return the ranges of ``length``-byte prefixes that match a neighbour."""
    texts = Texts.of(stretches["text"])
    keys, starts, suffix_counts = columns(stretches, "key", "start", "suffixes")
    sorter, repeated = SuffixSorter(texts.raw), []
    for suffixes in sorter.buckets(expand_ranges(texts.offsets[:-1], suffix_counts)):
        # Prefilter on the last 8 bytes of the prefix, where most adjacent suffixes differ.
        tails = texts.octets[suffixes + length - 8]
        candidates = np.flatnonzero(tails[1:] == tails[:-1])
        left = suffixes[candidates]
        right = suffixes[candidates + 1]
        is_match = sorter.prefixes(left, length) == sorter.prefixes(right, length)
        repeated += [left[is_match], right[is_match]]
    positions = np.sort(np.concatenate(repeated))
    row_ids = np.searchsorted(texts.offsets, positions, "right") - 1
    positions += starts[row_ids] - texts.offsets[row_ids]
    row_ids, range_starts, range_ends = merge_intervals(
        row_ids, positions, positions + length
    )
    return keys[row_ids], range_starts, range_ends


def _merge_ranges_by_key(pieces: pa.Table) -> pa.Table:
    keys, starts, ends = columns(pieces, "key", "start", "end")
    keys, row_ids = np.unique(keys, return_inverse=True)
    return pa.table(
        {"key": keys, "spans": span_lists(row_ids, starts, ends, len(keys))}
    )
