"""Remove passages that are near-duplicates of an earlier document, using compact windows.

The tokens are word shingles. Under one hash function, a node of a text's Cartesian tree is the
min-hash of every passage that contains it and stays within its subtree. A single record, called a
compact window, therefore represents all those passages (Peng, Wang and Deng, 2023).

1. For each text and each of several hash functions, emit the windows wide enough for a passage.
2. Group windows by min-hash and match each one with the earliest window in its group.
3. Join matched windows on their intervals. A range where enough hashes overlap is a candidate.
4. Verify each candidate, shingle by shingle, against every document it was matched with.
5. The earliest document with a passage's min-hashes may be a false positive. Wherever previously
   seen shingles are dense enough to form a duplicate that has not been cut yet, search more and
   more of the documents containing them, until the span is cut or no documents remain. A span only
   requests documents containing its rarer shingles, since any duplicate must include one of those.
   The source words around such shingles are sent once per bucket of documents, however many of its
   documents request them, and document-source pairs are only formed within the bucket.

Shingles that are consecutive in every occurrence are stored as one row, a run, as are evenly spaced
repeats of a very common shingle. The tables in step 5 therefore have about one row per document and
shared passage or common shingle. Each step's shuffle files are deleted once its result is saved,
and data for document pairs is shuffled in batches, so disk usage stays proportional to the corpus.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linemill.llm.arrays import (
    search_sorted,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_by_load,
    find_member_indices,
    expand_ranges,
    run_offsets,
    segment_sums,
)
from linemill.llm.corpus import Corpus, save_and_check_broadcastable, save_for_join
from linemill.llm.parcels import (
    BUNDLE_SCHEMA,
    bucket_bytes,
    bucket_count,
    bundle_records,
    apply_per_bundled_bucket,
    apply_per_document,
    apply_per_duplicate_hash,
    apply_per_duplicate_hash_and_document,
)
from linemill.llm.spans import (
    SPAN_BYTES,
    SPANS_TYPE,
    spans_or_empty,
    merge_spans,
    without_spans,
)
from linemill.llm.tasks import (
    BATCH_BYTES,
    columns,
    coalesce_tables,
    map_partitions,
    map_texts,
    nest_by_row,
    text_batches,
    release_memory_after,
    flatten_struct_lists,
)
from linemill.llm.texts import Texts, Words, shingles_of
from linemill.llm.windows import (
    SHINGLE_BATCH_SIZE,
    compact_windows,
    find_overlap_intervals,
    find_dense_clusters,
    contains_any_point,
    prefilter_alignments,
    count_prior_occurrences,
    find_candidate_alignments,
    find_candidate_spans,
    find_similar_spans,
)
from linemill.operators.skew import (
    SALT_COLUMN,
    find_hot_keys,
    salted_join,
    replicate_across_salts,
    add_salt,
)
from linemill.settings import overridden
from linemill.sinks.workspace import Workspace

# A window takes 32 bytes, and prose averages about six bytes per word.
_WINDOW_BYTES = 32
_WORD_BYTES = 6
_MATCH_BYTES = 64
_SHINGLE_BYTES = 24
_PROBE_REQUEST_BYTES = 32
# Size of one excerpt word after shuffle compression.
_EXCERPT_WORD_BYTES = 4

# Without this, shuffle files stay on disk until their plan happens to be garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

# Memory used by the search arrays, as a multiple of the text size.
_SEARCH_FACTOR = 8

# Each pass over the uncut spans searches this many times as many sources as the previous pass.
_GROWTH_FACTOR = 32
_FIRST_WAVE_WORDS = 2**12
_WORD_BATCH_SIZE = 2**19
# Arrays of this many words stay in the CPU cache between verification steps.
_VERIFY_BATCH_SIZE = 2**16
_PAIR_BATCH_BYTES = 2**24

# Lead positions in a source are tracked in sections of this many words.
_SECTION_WORDS = 16
# Maximum spacing within a run, limited because a source sends all words between a run's shingles.
_MAX_STEP = 128
# Placeholder for words omitted from a source. This byte never occurs in valid UTF-8.
_OMITTED_MARKER = 0xFF

_POSITION_COLUMNS = ("key", "at", "before", "after")
_SOURCE_COLUMNS = ("source", "source_at", "source_before", "source_after")
_MATCH_DTYPE = np.dtype(
    [(name, np.int64) for name in ("key", "source", "crowd")]
    + [
        (name, np.int32)
        for name in (*_POSITION_COLUMNS[1:], *_SOURCE_COLUMNS[1:], "run")
    ]
    + [("crowded", bool)]
)
_ALIGNMENT_COLUMNS = ("key", "source", "shift", "begin", "end")
_CANDIDATE_SCHEMA = "key long, source long, shift int, begin long, end long"
_RUN_COLUMNS = ("key", "at", "length", "step", "mark", "places", "later")
_LEAD_SCHEMA = (
    "key long, at int, length int, step int, mark long, places long, later boolean, "
    "begin long, end long"
)
_QUERY_DOC_SCHEMA = (
    "key long, text string, cuts array<struct<first: int, stop: int>>, "
    "leads array<struct<hash: long, begin: long, end: long, places: long>>, "
    "probes array<struct<mark: long, places: long>>, hash long, places long"
)
_COMPRESSED_SOURCE_SCHEMA = (
    "source long, doc_id long, buckets array<int>, "
    "size long, length long, words binary, repeats binary"
)

# A cut is a range to remove: words ``first`` to ``stop``, or equivalently bytes ``start`` to ``end``.
_CUT_SCHEMA = pa.schema(
    dict.fromkeys(("key", "source_id"), pa.int64())
    | dict.fromkeys(("first", "stop", "start", "end"), pa.int32())
)


@dataclass(frozen=True)
class PassageRules:
    """Matching thresholds and search parameters for passage deduplication.

    A passage has at least ``min_words`` words. It duplicates another of the same length if their
    shingle multisets have a Jaccard similarity of at least ``similarity``. It becomes a candidate
    if at least ``votes`` of its ``hashes`` min-hashes occur earlier. With the defaults, a duplicate
    with similarity 0.75 gets enough votes 97% of the time. An exact duplicate matches on every
    hash, so it never remains intact in two documents.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.75
    hashes: int = 8
    votes: int = 4

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words and 0 < self.votes <= self.hashes
        ):
            raise ValueError(
                "need 0 < shingle_words <= min_words and 0 < votes <= hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """Maximum distance that inserted or deleted words may shift a shingle from its match."""
        return self.width - 1


def repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each row's ``doc_id``, duplicate byte ``spans``, ``source_ids`` and remaining ``text``.

    Spans fall on word boundaries and cover at least ``min_words`` words. The row with the lowest id
    keeps its passage; null ids sort last, and one of any duplicate rows is treated as the first.
    Repeats within a single row are kept. Words are split on ASCII whitespace, with A to Z
    lowercased. Texts without spans, including null and empty ones, are returned unchanged.
    """
    annotated = _with_repeated_spans(docs, rules)
    return annotated.selectExpr(
        "bigint(row.doc_id) AS doc_id", "spans", "source_ids", "text"
    )


def drop_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove duplicate passages, keeping all columns and dropping rows that this leaves blank."""
    remaining = _with_repeated_spans(docs, rules).where(
        (size("spans") == 0) | col("text").rlike(r"\S")
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_repeated_spans(docs: DataFrame, rules: PassageRules) -> DataFrame:
    workspace = Workspace(docs.sparkSession, "cuts")
    scratch = Workspace(docs.sparkSession, "passages")
    corpus = Corpus.of(docs, workspace)
    row_bytes = (size("spans") + size("source_ids")) * SPAN_BYTES
    with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans = save_for_join(
            _aggregate_spans(_find_repeats(corpus, rules, scratch)),
            workspace,
            row_bytes,
        )
    scratch.clear()
    remaining_text = without_spans(col("row.text").cast("binary"), col("spans")).cast(
        "string"
    )
    return corpus.rows.join(spans, "key", "left").select(
        "row",
        spans_or_empty(col("spans")).alias("spans"),
        coalesce("source_ids", array().cast("array<long>")).alias("source_ids"),
        when(col("spans").isNull(), col("row.text"))
        .otherwise(remaining_text)
        .alias("text"),
    )


def _aggregate_spans(cuts: DataFrame) -> DataFrame:
    """Aggregate cuts into one ``key, spans, source_ids`` row per affected document."""
    # Sorting starts and ends independently preserves the union and eliminates nested ranges.
    endpoints = (sort_array(collect_list(name)) for name in ("start", "end"))
    aggregated = cuts.groupBy("key").agg(
        arrays_zip(*endpoints).cast(SPANS_TYPE).alias("spans"),
        expr("array_sort(flatten(collect_set(array(source_id)))) AS source_ids"),
    )
    return aggregated.withColumn("spans", merge_spans(col("spans")))


def _find_repeats(
    corpus: Corpus, rules: PassageRules, workspace: Workspace
) -> DataFrame:
    """Return all cuts, with the same schema as :func:`_verified`.

    Among identical texts, only the first is included in the iterative search.
    """
    candidates = _candidates(corpus, rules, workspace)
    regions = candidates.where("source IS NULL")
    duplicates = _find_exact_duplicates(
        _select_referenced_texts(corpus, regions, "key", workspace), workspace
    )
    alignments = candidates.dropna().unionByName(duplicates)
    new_cuts = [
        _verified(corpus, alignments.where(predicate), rules, workspace)
        for predicate in _instalments(
            corpus, xxhash64("key", lit(2)), _estimate_excerpt_bytes(candidates, rules)
        )
    ]
    cuts = reduce(DataFrame.union, new_cuts)
    runs, count = _find_shared_runs(
        corpus, regions.join(duplicates, "key", "left_anti"), rules, workspace
    )
    leads, count = _find_unresolved_leads(
        runs.where("later"), count, cuts, rules, workspace
    )
    if not count:
        return cuts

    hot_key_stats = runs.where("places = 0 AND nth = 0").groupBy("mark")
    hot_key_stats = hot_key_stats.agg(
        F.count("*").alias("places"), F.min("key").alias("earliest")
    )
    hot_key_stats = save_for_join(hot_key_stats, workspace)
    occurrences = runs.join(
        save_for_join(leads.select("mark").distinct(), workspace), "mark", "left_semi"
    )
    previous_leads = leads
    leads = workspace.save(_with_hot_key_counts(leads, hot_key_stats))
    occurrences = workspace.save(occurrences.drop("places", "later"))
    workspace.discard(runs, candidates, previous_leads)
    last_pos_sql = "at + (length - 1) * step"
    section_sql = f"explode(sequence(at div {_SECTION_WORDS}, ({last_pos_sql}) div {_SECTION_WORDS}))"
    sections = occurrences.selectExpr(
        "key AS source", f"{section_sql} AS section"
    ).groupBy("source")
    sections = workspace.save(
        sections.agg(expr("collect_set(int(section)) AS sections"))
    )
    postings = occurrences.where("nth = 0").selectExpr("mark", "key AS source")
    rank_start = 0
    while count:
        rank_stop = max(rank_start, 1) * _GROWTH_FACTOR
        new_cuts = _search_earlier_sources(
            corpus,
            leads,
            postings,
            sections,
            cuts,
            (rank_start, rank_stop),
            rules,
            workspace,
        )
        cuts = cuts.union(new_cuts)
        # Once every document containing a shingle has been searched, it cannot yield new matches.
        remaining = leads.where(f"places > {rank_stop} AND later")
        previous_leads, rank_start = leads, rank_stop
        leads, count = _find_unresolved_leads(remaining, count, cuts, rules, workspace)
        workspace.discard(previous_leads)
    return cuts


def _instalments(corpus: Corpus, number: Column, total_bytes: int) -> list[Column]:
    """Return predicates that batch rows by ``number``, capping each shuffle near the corpus size."""
    max_bytes = max(corpus.text_bytes, bucket_bytes(corpus.rows.sparkSession))
    num_batches = max(math.ceil(total_bytes / max_bytes), 1)
    return [
        pmod(number, lit(num_batches)) == batch_id for batch_id in range(num_batches)
    ]


def _estimate_excerpt_bytes(candidates: DataFrame, rules: PassageRules) -> int:
    """Estimate the size in bytes of the excerpts needed to verify the candidates."""
    word_count = expr(
        f"max(end + shift) - min(begin + shift) + {2 * rules.reach} AS words"
    )
    excerpts = candidates.dropna().groupBy("key", "source").agg(word_count)
    return (excerpts.agg(F.sum("words")).first()[0] or 0) * _EXCERPT_WORD_BYTES


def _draw(key: str) -> Column:
    """Hash a source key to a search order in [0, 1), so a span's leads select the same sources."""
    return expr(f"pmod(xxhash64({key}), {2**30}) / {2**30}")


def _select_referenced_texts(
    corpus: Corpus, rows: DataFrame, key_column: str, workspace: Workspace
) -> DataFrame:
    keys = save_for_join(
        rows.select(col(key_column).alias("key")).distinct(), workspace
    )
    return corpus.texts.join(keys, "key", "left_semi").withColumnRenamed(
        "key", key_column
    )


def _build_windows(batch: pa.RecordBatch, rules: PassageRules) -> pa.Table:
    shingles, offsets = Words.of(Texts.of(batch["text"])).shingles(rules.shingle_words)
    tables = []
    for multiplier in mix64(np.arange(rules.hashes)) | np.uint64(1):
        hashes = shingles * multiplier
        row, left, pos, last, right = compact_windows(hashes, offsets, rules.width)
        fields = dict(
            at=pos - offsets[row], before=pos - left, after=right - pos, run=last - pos
        )
        int32_fields = {
            name: values.astype(np.int32) for name, values in fields.items()
        }
        tables.append(
            pa.table(
                {
                    "hash": mix64(hashes[pos]),
                    "key": batch["key"].take(row),
                    **int32_fields,
                }
            )
        )
    return pa.concat_tables(tables)


def _with_earliest_source(
    windows: pa.Table, offsets: np.ndarray, crowded: np.ndarray
) -> np.ndarray:
    """Set each window's ``source`` to the earliest in its group. Hot-key windows keep their hash."""
    hashes, keys, pos = columns(windows, "hash", "key", "at")
    group = offsets_to_segment_ids(offsets)
    min_keys = np.minimum.reduceat(keys, offsets[:-1])
    rank = np.where(keys == min_keys[group], pos, 2**31 - 1).astype(np.int64) << 32
    earliest = (
        np.minimum.reduceat(rank + np.arange(len(rank)), offsets[:-1]) & 0xFFFFFFFF
    )
    selected = np.flatnonzero(
        (crowded | (np.maximum.reduceat(keys, offsets[:-1]) > min_keys))[group]
    )

    matches = np.empty(len(selected), _MATCH_DTYPE)
    group = group[selected]
    for doc_col, source_col, values in zip(
        _POSITION_COLUMNS, _SOURCE_COLUMNS, columns(windows, *_POSITION_COLUMNS)
    ):
        matches[doc_col], matches[source_col] = (
            values[selected],
            values[earliest][group],
        )
    matches["run"], matches["crowded"] = (
        columns(windows, "run")[0][selected],
        crowded[group],
    )
    matches["crowd"] = hashes[selected].view(np.int64) * crowded[group]
    return matches


def _candidates(corpus: Corpus, rules: PassageRules, workspace: Workspace) -> DataFrame:
    """Return candidate alignments as ``key, begin, end, source, shift``.

    Each is a range of shingles that may occur ``shift`` positions later in ``source``. A row with a
    null source is a region: passages that share enough min-hashes with other documents, whether
    earlier or later.
    """
    windows_per_word = 2 * rules.hashes / (rules.width + 1)
    estimated_bytes = corpus.text_bytes / _WORD_BYTES * windows_per_word * _WINDOW_BYTES
    num_buckets = bucket_count(workspace.spark, estimated_bytes)
    matches = apply_per_duplicate_hash(
        corpus.texts.drop("doc_id"),
        partial(_build_windows, rules=rules),
        lambda *groups: bundle_records(_with_earliest_source(*groups), num_buckets),
        BUNDLE_SCHEMA,
        estimated_bytes,
    )
    schema = f"{_CANDIDATE_SCHEMA}, crowd long, at int, before int, after int, elected boolean"
    merged = apply_per_bundled_bucket(
        matches, _MATCH_DTYPE, partial(_filter_and_merge_windows, rules=rules), schema
    )
    merged, metrics = workspace.save_measured(merged, rows=F.count("*"))

    hot_windows = merged.where("crowd IS NOT NULL").select(
        *_POSITION_COLUMNS, "crowd", "elected"
    )
    source_fields = (
        col(name).alias(alias)
        for name, alias in zip(_POSITION_COLUMNS, _SOURCE_COLUMNS)
    )
    first_window = F.min(struct(*source_fields)).alias("first")
    earliest = workspace.save(
        hot_windows.groupBy("crowd").agg(first_window, F.count("*").alias("windows"))
    )
    hot_keys = find_hot_keys(earliest, ["crowd"], "windows")
    sources = earliest.select("crowd", "first.*")
    hot_matches = salted_join(
        hot_windows.where("elected"), sources, ["crowd"], "key", hot=hot_keys
    )
    resolved = merged.where("crowd IS NULL").select(*_ALIGNMENT_COLUMNS)
    rows = resolved.dropna().unionByName(
        hot_matches.select(*_POSITION_COLUMNS, *_SOURCE_COLUMNS),
        allowMissingColumns=True,
    )
    estimated_bytes = metrics["rows"] * _MATCH_BYTES
    alignments = apply_per_document(
        rows,
        partial(_merge_hot_key_windows, rules=rules),
        _CANDIDATE_SCHEMA,
        estimated_bytes,
    )
    candidates = workspace.save(alignments.union(resolved.where("source IS NULL")))
    workspace.discard(merged, earliest)
    return candidates


def _filter_and_merge_windows(matches: pa.Table, rules: PassageRules) -> pa.Table:
    """Keep windows containing a passage with enough votes, and merge those that align.

    A hot-key window votes before its source is known. It is passed through unmerged if it has
    enough votes (``elected``) or may be the earliest window with its hash.
    """
    keys, pos, before, after, run, is_hot = columns(
        matches, *_POSITION_COLUMNS, "run", "crowded"
    )
    doc_keys, row = np.unique(keys, return_inverse=True)
    packed_pos = (row << 32) + pos
    first = packed_pos - before
    last = packed_pos + np.minimum(run, after - rules.reach)
    has_quorum = contains_any_point(
        first, last, find_overlap_intervals(first, last, rules.votes)[0]
    )
    alignments = _merge_alignments(
        _build_alignments(matches.filter(has_quorum & ~is_hot), rules)
    )

    source, source_pos = columns(matches, "source", "source_at")
    hot_windows = matches.select([*_POSITION_COLUMNS, "crowd"]).append_column(
        "elected", pa.array(has_quorum)
    )
    hot_windows = hot_windows.filter(
        is_hot & (has_quorum | ((source == keys) & (source_pos == pos)))
    )

    first, last = find_overlap_intervals(
        first[has_quorum], (packed_pos + after)[has_quorum], rules.votes
    )
    row, begin, end = merge_intervals(first >> 32, first % 2**32, last % 2**32 + 1)
    regions = pa.table({"key": doc_keys[row], "begin": begin, "end": end})
    return pa.concat_tables(
        [alignments, regions, hot_windows], promote_options="default"
    )


def _merge_hot_key_windows(rows: pa.Table, rules: PassageRules) -> pa.Table:
    """Merge existing alignments with the hot-key windows, whose sources are now resolved."""
    hot_alignments = _build_alignments(rows.filter(rows["shift"].is_null()), rules)
    return _merge_alignments(
        pa.concat_tables([rows.select(_ALIGNMENT_COLUMNS).drop_null(), hot_alignments])
    )


def _build_alignments(matches: pa.Table, rules: PassageRules) -> pa.Table:
    """An alignment for each window whose source is another document."""
    keys, pos, before, after = columns(matches, *_POSITION_COLUMNS)
    source, source_pos, source_before, source_after = columns(matches, *_SOURCE_COLUMNS)
    before = np.maximum(np.minimum(before, source_before), rules.reach, dtype=np.int64)
    after = np.maximum(np.minimum(after, source_after), rules.reach, dtype=np.int64)
    fields = [
        keys,
        source,
        source_pos - pos,
        np.maximum(pos - before, 0),
        pos + after + 1,
    ]
    return pa.table(fields, _ALIGNMENT_COLUMNS).filter(source != keys)


def _merge_alignments(alignments: pa.Table) -> pa.Table:
    """Merge a document's overlapping or adjacent alignments that share a source and shift."""
    keys, source, shift, begin, end = columns(alignments, *_ALIGNMENT_COLUMNS)
    order = _stable_argsort(_ranks(keys), _ranks(source), shift)
    group_offsets = run_offsets(keys[order], source[order], shift[order])
    group, begin, end = merge_intervals(
        offsets_to_segment_ids(group_offsets), begin[order], end[order]
    )
    merged = alignments.select(["key", "source", "shift"]).take(
        order[group_offsets[group]]
    )
    return merged.append_column("begin", [begin]).append_column("end", [end])


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _stable_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for multiple keys, downcasting so NumPy can use radix sort."""
    keys = (key - key.min(initial=0) for key in reversed(keys))
    return np.lexsort(
        [key.astype(np.min_scalar_type(key.max(initial=0))) for key in keys]
    )


def _find_exact_duplicates(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return candidates that align each duplicate text in full with its first occurrence."""
    digests = workspace.save(
        texts.selectExpr(
            "key", "sha2(text, 256) AS digest", "bigint(octet_length(text)) AS end"
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("key").alias("source"), F.count("*").alias("rows")
    )
    duplicates = digests.join(
        save_for_join(groups.where("rows > 1"), workspace, 64), "digest"
    )
    return duplicates.where("key != source").selectExpr(
        "key", "source", "0 AS shift", "0L AS begin", "end"
    )


def _find_shared_runs(
    corpus: Corpus, regions: DataFrame, rules: PassageRules, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Return the runs of shingles shared between regions, and their total shingle count.

    A run has ``length`` shingles, ``step`` apart, starting at ``at`` in document ``key``. Its
    fingerprint, ``mark``, is the same for every occurrence. ``nth`` is its occurrence index within
    the document, ``places`` is its document frequency, and ``later`` means an earlier document may
    contain it. A hot-key shingle forms its own runs, with ``places`` set to 0.
    """
    doc_regions = regions.groupBy("key").agg(
        expr("collect_list(struct(begin, end)) AS regions")
    )
    doc_regions = save_for_join(doc_regions, workspace, size("regions") * SPAN_BYTES)
    num_shingles = (
        doc_regions.select(inline("regions")).selectExpr("sum(end - begin)").first()[0]
        or 0
    )
    runs = apply_per_duplicate_hash_and_document(
        corpus.texts.drop("doc_id").join(doc_regions, "key"),
        partial(_region_shingles, rules=rules),
        _mark_shared_shingles,
        _merge_shingle_runs,
        "key long, at int, mark long, places long, later boolean, length int, step int, nth int",
        num_shingles * _SHINGLE_BYTES,
    )
    runs, metrics = workspace.save_measured(runs, shingles=F.sum("length"))
    return runs, metrics["shingles"] or 0


def _region_shingles(batch: pa.RecordBatch, rules: PassageRules) -> pa.Table:
    shingles, offsets = Words.of(Texts.of(batch["text"])).shingles(rules.shingle_words)
    regions, region_offsets = flatten_struct_lists(batch["regions"])
    row, begin, end = merge_intervals(
        offsets_to_segment_ids(region_offsets), *columns(regions, "begin", "end")
    )
    row = np.repeat(row, end - begin)
    pos = expand_ranges(begin, end - begin)
    hashes = shingles[offsets[row] + pos]
    keys = batch["key"].take(row)
    occurrence = count_prior_occurrences(hashes, row)
    return pa.table(
        {"hash": hashes, "key": keys, "at": pos.astype(np.int32), "nth": occurrence}
    )


def _mark_shared_shingles(
    shingles: pa.Table, offsets: np.ndarray, crowded: np.ndarray
) -> pa.Table:
    """Fingerprint each shared shingle by its occurrences.

    Shifting every occurrence forward by one word increments the fingerprint by one.
    """
    hashes, keys, pos, occurrence = columns(shingles, "hash", "key", "at", "nth")
    group = offsets_to_segment_ids(offsets)
    is_later = crowded[group] | (keys > np.minimum.reduceat(keys, offsets[:-1])[group])
    is_earlier = keys < np.maximum.reduceat(keys, offsets[:-1])[group]
    min_pos = np.minimum.reduceat(pos, offsets[:-1])
    pattern_hash = segment_sums(
        mix64(mix64(keys) + (pos - min_pos[group]).astype(np.uint64)), offsets
    )
    fingerprints = np.where(
        crowded, hashes[offsets[:-1]], pattern_hash + min_pos.astype(np.uint64)
    )
    doc_freq = np.where(crowded, 0, segment_sums(occurrence == 0, offsets))
    fields = dict(
        mark=fingerprints.view(np.int64)[group], places=doc_freq[group], later=is_later
    )
    return pa.table({"key": keys, "at": pos, **fields}).filter(is_later | is_earlier)


def _merge_shingle_runs(shingles: pa.Table) -> pa.Table:
    """Merge adjacent shingles with consecutive fingerprints, and evenly spaced hot-key repeats."""
    keys, pos, fingerprints, doc_freq = columns(shingles, "key", "at", "mark", "places")
    order = np.argsort((np.unique(keys, return_inverse=True)[1] << 32) + pos)
    non_hot = order[doc_freq[order] > 0]
    hot = order[doc_freq[order] == 0]
    order = np.append(non_hot, hot[np.argsort(fingerprints[hot], kind="stable")])
    keys = keys[order]
    pos = pos[order]
    fingerprints = fingerprints[order]
    non_hot = doc_freq[order] > 0

    steps = np.diff(pos, prepend=pos[:1])
    steps[run_offsets(keys, fingerprints - pos * non_hot)[:-1]] = 0
    steps[steps > np.where(non_hot, 1, _MAX_STEP)] = 0
    previous_steps = np.roll(steps, 1)
    run_starts = np.flatnonzero(
        (steps == 0) | ((previous_steps > 0) & (steps != previous_steps))
    )
    lengths = np.diff(run_starts, append=len(pos)).astype(np.int32)
    runs = shingles.take(order[run_starts]).append_column("length", [lengths])
    runs = runs.append_column("step", [np.maximum(steps[run_starts + lengths - 1], 1)])
    return runs.append_column(
        "nth", [count_prior_occurrences(fingerprints[run_starts], keys[run_starts])]
    )


def _members(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and document position of every shingle in the runs."""
    pos, length, step = columns(runs, "at", "length", "step")
    return offsets_to_segment_ids(lengths_to_offsets(length)), pos.repeat(
        length
    ) + expand_ranges(0, length) * step.repeat(length)


def _with_hot_key_counts(runs: DataFrame, hot_key_stats: DataFrame) -> DataFrame:
    """Fill in exact ``places`` and ``later`` values for runs of hot-key shingles."""
    hot_runs = runs.where("places = 0").drop("places").join(hot_key_stats, "mark")
    hot_runs = hot_runs.withColumn("later", expr("key > earliest")).drop("earliest")
    return runs.where("places > 0").unionByName(hot_runs)


def _find_unresolved_leads(
    runs: DataFrame,
    count: int,
    cuts: DataFrame,
    rules: PassageRules,
    workspace: Workspace,
) -> tuple[DataFrame, int]:
    """Return the runs of leads among at most ``count`` shingles, and the number of leads.

    A lead is a shingle in a candidate span, from ``begin`` to ``end``, that still has uncut words.
    """
    rows = runs.select(*_RUN_COLUMNS).unionByName(
        cuts.selectExpr("key", "first AS at", "stop"), allowMissingColumns=True
    )
    estimated_bytes = (count + cuts.count()) * _MATCH_BYTES
    leads = apply_per_document(
        rows, partial(_extract_leads, rules=rules), _LEAD_SCHEMA, estimated_bytes
    )
    leads, metrics = workspace.save_measured(leads, shingles=F.sum("length"))
    return leads, metrics["shingles"] or 0


def _extract_leads(rows: pa.Table, rules: PassageRules) -> pa.Table:
    keys, pos = columns(rows, "key", "at")
    row = np.unique(keys, return_inverse=True)[1]
    stop = rows["stop"].fill_null(0).to_numpy()
    runs = rows.select(_RUN_COLUMNS).filter(stop == 0)
    run, packed_pos = _members(runs)
    packed_pos += (row[stop == 0] << 32)[run]
    spans = find_candidate_spans(np.sort(packed_pos), rules.width, rules.similarity)
    has_uncut = _has_uncut_words(
        spans, merge_intervals(row[stop > 0], pos[stop > 0], stop[stop > 0]), rules
    )
    begin, end = spans[:, has_uncut]

    # A run with gaps may extend past one span and into the next.
    span = np.searchsorted(begin, packed_pos, "right") - 1
    in_span = packed_pos < np.append(end, 0)[span]
    run, packed_pos, span = run[in_span], packed_pos[in_span], span[in_span]
    lead_offsets = run_offsets(run, span)
    lead_starts = lead_offsets[:-1]
    leads = {name: runs[name].take(run[lead_starts]) for name in _RUN_COLUMNS}
    pos, begin, end = (
        np.stack(
            [packed_pos[lead_starts], begin[span[lead_starts]], end[span[lead_starts]]]
        )
        % 2**32
    )
    leads |= dict(
        at=pos.astype(np.int32), length=np.diff(lead_offsets).astype(np.int32)
    )
    return pa.table(leads | dict(begin=begin, end=end))


def _has_uncut_words(
    spans: np.ndarray, cuts: tuple[np.ndarray, ...], rules: PassageRules
) -> np.ndarray:
    """Flag spans from :func:`find_candidate_spans` with a word outside their row's merged ``cuts``."""
    row, first, stop = cuts
    cut_index = np.searchsorted((row << 32) + first, spans[0], "right")
    return (
        np.append(0, (row << 32) + stop)[cut_index] < spans[1] + rules.shingle_words - 1
    )


def _expand_lead_runs(batch: pa.RecordBatch, rules: PassageRules) -> pa.Table:
    """Expand ``leads`` into shingles, sorted by ``row``, span and descending document frequency."""
    shingles, offsets = Words.of(Texts.of(batch["text"])).shingles(rules.shingle_words)
    runs, row_offsets = flatten_struct_lists(batch["leads"])
    run, pos = _members(runs)
    row = offsets_to_segment_ids(row_offsets)[run]
    leads = {
        name: runs[name].to_numpy()[run] for name in ("mark", "begin", "end", "places")
    }
    leads |= dict(row=row, at=pos, hash=shingles[offsets[row] + pos].view(np.int64))
    return pa.table(leads).take(
        np.lexsort((leads["hash"], -leads["places"], leads["begin"], row))
    )


def _with_probes(batch: pa.RecordBatch, rules: PassageRules) -> pa.Table:
    """Add each document's ``probes``, and the ``hash`` and ``places`` of its most frequent probe.

    Each span skips as many of its most frequent leads as possible, provided those alone cannot form
    a duplicate with an uncut word. The rest are its probes, so any source that adds to the cuts
    must contain one. Probes are identified by the ``mark`` and ``places`` of their runs.
    """
    shingles = _expand_lead_runs(batch, rules)
    lead_offsets = run_offsets(*columns(shingles, "row", "begin", "hash"))
    leads = shingles.take(lead_offsets[:-1])
    row, hashes, begin, doc_freq = columns(leads, "row", "hash", "begin", "places")
    span_offsets = run_offsets(row, begin)
    span = offsets_to_segment_ids(span_offsets)
    rank = expand_ranges(0, np.diff(span_offsets))
    cuts, cut_offsets = flatten_struct_lists(batch["cuts"])
    cuts = merge_intervals(
        offsets_to_segment_ids(cut_offsets), *columns(cuts, "first", "stop")
    )

    lead = offsets_to_segment_ids(lead_offsets)
    packed_pos = (span[lead] << 32) + shingles["at"].to_numpy()
    packed_pos, lead = np.sort(packed_pos), lead[np.argsort(packed_pos)]
    skip_low = np.zeros(len(span_offsets) - 1, np.int64)
    skip_high = np.diff(span_offsets)
    while (is_active := skip_high - skip_low > 1).any():
        mid = (skip_low + skip_high) // 2
        is_skipped = (is_active[span] & (rank < mid[span]))[lead]
        candidates = find_candidate_spans(
            packed_pos[is_skipped], rules.width, rules.similarity
        )
        parent_span = candidates[0] >> 32
        can_match = np.zeros(len(mid), bool)
        can_match[
            parent_span[
                _has_uncut_words(
                    (row[span_offsets[parent_span]] << 32) + candidates % 2**32,
                    cuts,
                    rules,
                )
            ]
        ] = True
        skip_low = np.where(can_match, skip_low, mid)
        skip_high = np.where(can_match, mid, skip_high)

    probes = np.flatnonzero(rank >= skip_low[span])
    probes = probes[np.lexsort((hashes[probes], -doc_freq[probes], row[probes]))]
    most_frequent = probes[run_offsets(row[probes])[:-1]]
    runs = (
        leads.select(["mark", "places"]).take(probes).to_struct_array().combine_chunks()
    )
    leads = (
        leads.select(["hash", "begin", "end", "places"])
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        {
            **{name: batch[name] for name in ("key", "text", "cuts")},
            "leads": nest_by_row(row, leads, len(batch)),
            "probes": nest_by_row(row[probes], runs, len(batch)),
            "hash": hashes[most_frequent],
            "places": doc_freq[most_frequent],
        }
    )


def _search_earlier_sources(
    corpus: Corpus,
    leads: DataFrame,
    postings: DataFrame,
    sections: DataFrame,
    cuts: DataFrame,
    rank_range: tuple[int, int],
    rules: PassageRules,
    workspace: Workspace,
) -> DataFrame:
    """Return new cuts from earlier documents containing leads, in the half-open ``rank_range``."""
    doc_cuts = cuts.groupBy("key").agg(expr("collect_set(struct(first, stop)) AS cuts"))
    doc_leads = leads.groupBy("key").agg(
        expr(
            "collect_list(struct(at, length, step, mark, begin, end, places)) AS leads"
        )
    )
    query_docs = (
        _select_referenced_texts(corpus, leads, "key", workspace)
        .join(doc_leads.hint("merge"), "key")
        .join(doc_cuts.hint("merge"), "key", "left")
    )
    query_docs, metrics = workspace.save_measured(
        map_texts(query_docs, partial(_with_probes, rules=rules), _QUERY_DOC_SCHEMA),
        rows=F.count("*"),
        size=F.sum(octet_length("text")),
    )
    # Co-locate documents with the same most frequent probe, as they need mostly the same sources.
    num_buckets = bucket_count(workspace.spark, metrics["size"] * _SEARCH_FACTOR)
    salt_sql = (
        f"pmod(xxhash64(key, 0), places div {metrics['rows'] // num_buckets + 1} + 1)"
    )
    docs = query_docs.withColumn(
        "bucket", expr(f"int(pmod(xxhash64(hash, {salt_sql}), {num_buckets}))")
    )

    routes = _route_sources(docs, postings, rank_range, workspace)
    route_bytes = (size("buckets") + size("sections")) * 4
    routes = save_for_join(routes.join(sections, "source"), workspace, route_bytes)
    sources = corpus.texts.withColumnRenamed("key", "source").join(routes, "source")
    sources, metrics = workspace.save_measured(
        map_texts(
            sources, partial(_compress_texts, rules=rules), _COMPRESSED_SOURCE_SCHEMA
        ),
        sent=expr(
            f"sum(size(buckets) * ({_MATCH_BYTES}L + length(words) + length(repeats)))"
        ),
    )
    routed = sources.withColumn("bucket", explode("buckets")).drop("buckets")
    new_cuts = [
        workspace.save(
            _search_buckets(
                docs.where(predicate),
                routed.where(predicate),
                num_buckets,
                rank_range,
                rules,
            )
        )
        for predicate in _instalments(corpus, col("bucket"), metrics["sent"] or 0)[
            :num_buckets
        ]
    ]
    workspace.discard(query_docs, sources)
    return reduce(DataFrame.union, new_cuts)


def _route_sources(
    docs: DataFrame,
    postings: DataFrame,
    rank_range: tuple[int, int],
    workspace: Workspace,
) -> DataFrame:
    """Return each ``source`` in ``rank_range`` with the ``buckets`` where later documents probe it.

    Requests are aggregated per run, so each posting joins one row however many documents need it.
    """
    probes = docs.select("bucket", "key", inline("probes"))
    requests = probes.groupBy("mark", "places", "bucket").agg(
        F.max("key").alias("latest")
    )
    requests = requests.groupBy("mark", "places").agg(
        expr("collect_list(struct(bucket, latest)) AS calls"),
        F.max("latest").alias("latest"),
    )
    requests, can_broadcast = save_and_check_broadcastable(
        requests, workspace, size("calls") * _PROBE_REQUEST_BYTES
    )
    if can_broadcast:
        joined = postings.join(broadcast(requests), "mark")
    else:
        load = expr(f"places + double(size(calls)) * least(places, {rank_range[1]})")
        joined = salted_join(
            postings,
            requests,
            ["mark"],
            "source",
            hot=find_hot_keys(requests, ["mark"], load),
        )
    rank = _draw("source") * col("places")
    eligible = joined.where(
        (rank >= rank_range[0]) & (rank < rank_range[1]) & expr("source < latest")
    )
    eligible = eligible.selectExpr(
        "source", "filter(calls, each -> source < each.latest).bucket AS buckets"
    )
    buckets = array_distinct(flatten(collect_set("buckets")))
    return eligible.groupBy("source").agg(buckets.alias("buckets"))


def _search_buckets(
    docs: DataFrame,
    sent: DataFrame,
    num_buckets: int,
    rank_range: tuple[int, int],
    rules: PassageRules,
) -> DataFrame:
    """Find cuts by comparing documents with the sources ``sent`` to their ``bucket``."""
    # Split a bucket into parts if its sources are too large for a single task.
    max_bytes = bucket_bytes(docs.sparkSession)
    part_counts = expr(f"int(ceil(sum(size + {_MATCH_BYTES}) / {max_bytes})) AS parts")
    part_counts = broadcast(sent.groupBy("bucket").agg(part_counts))
    sent = sent.join(part_counts, "bucket").withColumns(
        {"part": expr("int(pmod(xxhash64(source, 1), parts))"), "draw": _draw("source")}
    )
    docs = docs.join(part_counts, "bucket").withColumn(
        "part", expr("explode(sequence(0, parts - 1))")
    )
    # Prevent partition coalescing: compressed sources take far more work than their size suggests.
    docs, sent = (
        df.drop("parts")
        .repartition(num_buckets, "bucket", "part")
        .groupBy("bucket", "part")
        for df in (docs.drop("probes"), sent)
    )

    def search_group(docs: pa.Table, sources: pa.Table) -> pa.Table:
        cuts = _search_bucket(docs, sources, rank_range, rules) if len(sources) else ()
        return release_memory_after(
            pa.concat_tables([_CUT_SCHEMA.empty_table(), *cuts])
        )

    return docs.cogroup(sent).applyInArrow(search_group, from_arrow_schema(_CUT_SCHEMA))


def _mask_words_near_leads(
    sections: pa.Array, offsets: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return a mask of the words that verification may read around ``sections`` containing leads.

    Verification reads ``reach`` words past a span, and a match may be shifted by as many again.
    """
    row = np.arange(len(sections)).repeat(sections.value_lengths().to_numpy())
    first = offsets[row] + sections.flatten().to_numpy() * _SECTION_WORDS
    margin = 2 * rules.reach + rules.shingle_words
    bounds = [first - margin, first + _SECTION_WORDS + margin]
    _, first, stop = merge_intervals(
        row, *np.clip(bounds, offsets[row], offsets[row + 1])
    )
    near_lead = np.zeros(offsets[-1], bool)
    near_lead[expand_ranges(first, stop - first)] = True
    return near_lead


def _compress_texts(batch: pa.RecordBatch, rules: PassageRules) -> pa.Table:
    """Run-length encode each text into ``words`` and ``repeats``, and compress both with zlib.

    Words far from any lead are replaced with a placeholder, so the rest keep their positions.
    """
    texts = Texts.of(batch["text"])
    words = Words.of(texts)
    near_lead = _mask_words_near_leads(batch["sections"], words.offsets, rules)
    run_bounds = run_offsets(
        words.hashes * near_lead, offsets_to_segment_ids(words.offsets)
    )
    run_starts = run_bounds[:-1]
    row_offsets = np.searchsorted(run_bounds, words.offsets)
    lengths = (
        np.where(
            near_lead[run_starts], words.ends[run_starts] - words.starts[run_starts], 1
        )
        + 1
    )
    word_bytes = texts.data[expand_ranges(words.starts[run_starts], lengths)]
    byte_offsets = lengths_to_offsets(lengths)
    word_bytes[byte_offsets[:-1][~near_lead[run_starts]]] = _OMITTED_MARKER
    word_bytes[byte_offsets[1:] - 1] = ord(" ")

    def compress_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        segments = np.split(values, offsets[1:-1])
        return pa.array(
            [zlib.compress(segment, 4) for segment in segments], pa.binary()
        )

    return pa.table(
        {
            **{name: batch[name] for name in ("source", "doc_id", "buckets")},
            "size": np.diff(byte_offsets[row_offsets]),
            "length": np.diff(words.offsets),
            "words": compress_segments(word_bytes, byte_offsets[row_offsets]),
            "repeats": compress_segments(
                np.diff(run_bounds).astype(np.int32), row_offsets
            ),
        }
    )


def _decompress_texts(
    sources: pa.Table, most: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress texts into word hashes and offsets, truncating each run to ``most`` words."""
    word_bytes, run_lengths = (
        [zlib.decompress(blob) for blob in sources[name].to_pylist()]
        for name in ("words", "repeats")
    )
    words = Words.of(Texts.of(pa.array(word_bytes, pa.large_binary())))
    run_lengths = np.frombuffer(b"".join(run_lengths), np.int32).clip(1, most)
    return (
        words.hashes.repeat(run_lengths),
        lengths_to_offsets(run_lengths)[words.offsets],
    )


def _search_bucket(
    docs: pa.Table, sources: pa.Table, rank_range: tuple[int, int], rules: PassageRules
) -> Iterator[pa.Table]:
    """Search each source in ``rank_range`` at every shift that could add to a document's cuts."""
    docs = docs.take(np.lexsort(columns(docs, "key", "hash"))).combine_chunks()
    texts = Texts.of(docs["text"])
    sources = sources.sort_by("source").combine_chunks()
    words = Words.of(texts)
    trailing_words = rules.shingle_words - 1
    doc_shingles, offsets = words.shingles(rules.shingle_words)
    cuts, cut_offsets = flatten_struct_lists(docs["cuts"])
    row, first, stop = merge_intervals(
        offsets_to_segment_ids(cut_offsets), *columns(cuts, "first", "stop")
    )
    is_uncut = np.ones(len(words.hashes), bool)
    is_uncut[expand_ranges(words.offsets[row] + first, stop - first)] = False
    first_word = expand_ranges(words.offsets[:-1], np.diff(offsets))
    uncut_word_cumsum = lengths_to_offsets(is_uncut)
    uncut_shingle_cumsum = lengths_to_offsets(
        uncut_word_cumsum.take(first_word + trailing_words + 1, mode="clip")
        > uncut_word_cumsum[first_word]
    )

    for starts, ends, source in _iter_candidate_pairs(
        docs, doc_shingles, offsets, uncut_shingle_cumsum, sources, rank_range, rules
    ):
        rows = np.searchsorted(offsets, starts, "right") - 1
        selected, source = np.unique(source, return_inverse=True)
        selected = sources.take(selected).rename_columns({"doc_id": "source_id"})
        source_words = _decompress_texts(selected)
        source_shingles = shingles_of(*source_words, rules.shingle_words)
        pair, *positions = find_candidate_alignments(
            doc_shingles,
            starts,
            ends,
            source_shingles,
            source,
            uncut_shingle_cumsum,
            rules.width,
            rules.similarity,
        )
        row, excerpt = rows[pair], source[pair]
        begin, end, origin = (pos - offsets[row] for pos in positions)
        alignments = (row, excerpt, begin, end + trailing_words, origin)
        is_candidate = prefilter_alignments(
            (words.hashes, words.offsets, doc_shingles, offsets),
            (*source_words, *source_shingles),
            alignments,
            rules.shingle_words,
            rules.width,
            rules.similarity,
        )
        yield from _cuts(
            docs,
            texts,
            words,
            is_uncut,
            selected,
            source_words,
            alignments,
            is_candidate,
            rules,
        )


def _iter_candidate_pairs(
    docs: pa.Table,
    doc_shingles: np.ndarray,
    offsets: np.ndarray,
    uncut_shingle_cumsum: np.ndarray,
    sources: pa.Table,
    rank_range: tuple[int, int],
    rules: PassageRules,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of shingle ranges, each paired with an eligible source that overlaps it enough.

    A run of equal shingles is looked up only once, so most pairs are rejected cheaply.
    """
    leads, row_offsets = flatten_struct_lists(docs["leads"])
    hashes, begin, end, doc_freq = columns(leads, "hash", "begin", "end", "places")
    base = offsets[offsets_to_segment_ids(row_offsets)]
    starts, first_lead, lead_span = np.unique(
        base + begin, return_index=True, return_inverse=True
    )
    ends = (base + end)[first_lead]
    rows = offsets_to_segment_ids(row_offsets)[first_lead]
    keys = columns(docs, "key")[0][rows]

    span, pos = offsets_to_segment_ids(
        lengths_to_offsets(ends - starts)
    ), expand_ranges(starts, ends - starts)
    run_bounds = run_offsets(doc_shingles[pos], span)
    span, pos, run_lengths = (
        span[run_bounds[:-1]],
        pos[run_bounds[:-1]],
        np.diff(run_bounds),
    )
    lead_keys = hashes.view(np.uint64) + lead_span.astype(np.uint64)
    order = np.argsort(lead_keys)
    lead_index, is_lead = search_sorted(
        lead_keys[order], doc_shingles[pos] + span.astype(np.uint64)
    )
    run_doc_freq = np.where(is_lead, doc_freq[order[lead_index]], np.nan)
    by_hash = np.argsort(doc_shingles[pos])
    group_offsets = run_offsets(doc_shingles[pos[by_hash]])
    unique_hashes = doc_shingles[pos[by_hash[group_offsets[:-1]]]]
    counts = np.diff(group_offsets)

    source_keys, rank_fractions, sizes, lengths = columns(
        sources, "source", "draw", "size", "length"
    )

    def generate_pairs() -> Iterator[pa.Table]:
        for chunk in split_by_load(sizes, BATCH_BYTES):
            truncated = _decompress_texts(sources[chunk], rules.shingle_words)
            source_shingles, source_offsets = shingles_of(
                *truncated, rules.shingle_words
            )
            hits = find_member_indices(source_shingles, unique_hashes)
            source = np.searchsorted(source_offsets, hits, "right") - 1 + chunk.start
            hits = np.sort(
                (source << 32) + np.searchsorted(unique_hashes, source_shingles[hits])
            )
            hits = hits[run_offsets(hits)[:-1]]
            hit_offsets = run_offsets(hits >> 32)
            loads = np.diff(lengths_to_offsets(counts[hits % 2**32])[hit_offsets])
            for part in split_by_load(loads, SHINGLE_BATCH_SIZE):
                source, group = np.divmod(
                    hits[hit_offsets[part.start] : hit_offsets[part.stop]], 2**32
                )
                source = source.repeat(counts[group])
                run = by_hash[expand_ranges(group_offsets[group], counts[group])]
                matches = np.sort(
                    ((source << 32) + run)[source_keys[source] < keys[span[run]]]
                )
                source, run = matches >> 32, matches & 0xFFFFFFFF
                pair = offsets_to_segment_ids(run_offsets(source, span[run]))
                rank = rank_fractions[source] * run_doc_freq[run]
                is_eligible = (
                    np.bincount(pair, (rank >= rank_range[0]) & (rank < rank_range[1]))
                    > 0
                )[pair]
                pair = pair[is_eligible]
                source = source[is_eligible]
                run = run[is_eligible]
                cluster_starts = find_dense_clusters(
                    pair,
                    pos[run],
                    run_lengths[run],
                    uncut_shingle_cumsum,
                    rules.width,
                    rules.similarity,
                )
                cluster_starts = cluster_starts[run_offsets(pair[cluster_starts])[:-1]]
                yield pa.table(
                    {
                        "stretch": span[run[cluster_starts]],
                        "source": source[cluster_starts],
                    }
                )

    for pairs in coalesce_tables(generate_pairs(), _PAIR_BATCH_BYTES):
        pair_span, source = columns(pairs, "stretch", "source")
        order = np.lexsort((source, rows[pair_span]))
        pair_span, source = pair_span[order], source[order]
        for chunk in _batch_candidate_pairs(
            rows[pair_span], (ends - starts)[pair_span], source, lengths
        ):
            yield starts[pair_span[chunk]], ends[pair_span[chunk]], source[chunk]


def _batch_candidate_pairs(
    row: np.ndarray,
    span_lengths: np.ndarray,
    source: np.ndarray,
    source_lengths: np.ndarray,
) -> Iterator[slice]:
    """Yield slices of pairs whose spans and distinct sources fit in memory together.

    A row's pairs stay in the same batch unless they alone exceed the batch size.
    """
    total = lengths_to_offsets(source_lengths[source] + span_lengths)
    group_offsets = run_offsets(
        row, (total[:-1] - total[np.searchsorted(row, row)]) // _WORD_BATCH_SIZE
    )
    batch_start = 0
    load = 0
    last_seen_batch = np.full(len(source_lengths), -1)
    for start, stop in pairwise(group_offsets):
        new_sources = source[start:stop][
            last_seen_batch[source[start:stop]] != batch_start
        ]
        last_seen_batch[new_sources] = batch_start
        load += source_lengths[new_sources].sum() + span_lengths[start:stop].sum()
        if load >= _WORD_BATCH_SIZE or stop == len(row):
            yield slice(batch_start, stop)
            batch_start, load = stop, 0


def _verified(
    corpus: Corpus, alignments: DataFrame, rules: PassageRules, workspace: Workspace
) -> DataFrame:
    """Verify candidate ``alignments`` against their sources and return the resulting cuts."""

    def make_partition_mapper(func):
        return lambda batches: (
            table for batch in text_batches(batches) for table in func(batch, rules)
        )

    hot_keys = workspace.save(
        find_hot_keys(alignments.groupBy("source").count(), ["source"], "count")
    )
    sources = replicate_across_salts(
        _select_referenced_texts(corpus, alignments, "source", workspace),
        hot_keys,
        ["source"],
    )
    requests = workspace.save(
        add_salt(alignments, hot_keys, ["source"], "key")
        .groupBy("source", SALT_COLUMN)
        .agg(expr("collect_list(struct(key, begin, end, shift)) AS requests"))
        .join(sources, ["source", SALT_COLUMN])
    )
    excerpts = map_partitions(
        requests,
        make_partition_mapper(_build_excerpts),
        "key long, source long, source_id long, words binary, "
        "alignments array<struct<begin: long, end: long, origin: long>>",
    )
    doc_excerpts = excerpts.groupBy("key").agg(
        expr("collect_list(struct(source, source_id, words, alignments)) AS excerpts")
    )
    doc_excerpts = doc_excerpts.join(
        _select_referenced_texts(corpus, alignments, "key", workspace).drop("doc_id"),
        "key",
    )
    cuts = workspace.save(
        map_partitions(
            doc_excerpts, make_partition_mapper(_verify), from_arrow_schema(_CUT_SCHEMA)
        )
    )
    workspace.discard(requests)
    return cuts


def _build_excerpts(batch: pa.RecordBatch, rules: PassageRules) -> Iterator[pa.Table]:
    """Build one excerpt per source and document, covering all of that document's requests.

    Each alignment holds the document's word range to verify and its ``origin``, the document
    position that corresponds to the start of the excerpt.
    """
    words = Words.of(Texts.of(batch["text"]))
    requests, request_offsets = flatten_struct_lists(batch["requests"])
    row = offsets_to_segment_ids(request_offsets)
    requests = requests.take(np.lexsort((*columns(requests, "key"), row)))
    keys, begin, end, shift = columns(requests, "key", "begin", "end", "shift")
    end = end + rules.shingle_words - 1
    source_base = words.offsets[row] + shift
    pair_offsets = run_offsets(row, keys)
    pair_starts = pair_offsets[:-1]
    pair = offsets_to_segment_ids(pair_offsets)
    starts = np.maximum(source_base + begin - rules.reach, words.offsets[row])
    stops = np.minimum(source_base + end + rules.reach, words.offsets[row + 1])
    starts, stops = np.minimum.reduceat(starts, pair_starts), np.maximum.reduceat(
        stops, pair_starts
    )
    fields = [begin, end, starts[pair] - source_base]
    alignments = pa.StructArray.from_arrays(fields, ["begin", "end", "origin"])
    alignments = nest_by_row(pair, alignments, len(pair_starts))
    for chunk in split_by_load(stops - starts, SHINGLE_BATCH_SIZE):
        excerpts = [
            words.hashes[start:stop].tobytes()
            for start, stop in zip(starts[chunk], stops[chunk])
        ]
        yield pa.table(
            {
                "key": keys[pair_starts[chunk]],
                "source": batch["source"].take(row[pair_starts[chunk]]),
                "source_id": batch["doc_id"].take(row[pair_starts[chunk]]),
                "words": pa.array(excerpts, pa.binary()),
                "alignments": alignments[chunk],
            }
        )


def _verify(batch: pa.RecordBatch, rules: PassageRules) -> Iterator[pa.Table]:
    texts = Texts.of(batch["text"])
    words = Words.of(texts)
    excerpts, excerpt_offsets = flatten_struct_lists(batch["excerpts"])
    flat_alignments, alignment_offsets = flatten_struct_lists(excerpts["alignments"])
    excerpt = offsets_to_segment_ids(alignment_offsets)
    serialized = Texts.of(excerpts["words"])
    source_words = serialized.data.view(np.uint64), serialized.offsets // 8
    alignments = (
        offsets_to_segment_ids(excerpt_offsets)[excerpt],
        excerpt,
        *columns(flat_alignments, "begin", "end", "origin"),
    )
    is_uncut = np.ones(len(words.hashes), bool)
    is_candidate = np.ones(len(excerpt), bool)
    return _cuts(
        batch,
        texts,
        words,
        is_uncut,
        excerpts,
        source_words,
        alignments,
        is_candidate,
        rules,
    )


def _cuts(
    batch: pa.RecordBatch | pa.Table,
    texts: Texts,
    words: Words,
    is_uncut: np.ndarray,
    excerpts: pa.Table,
    source_words: tuple[np.ndarray, np.ndarray],
    alignments: tuple[np.ndarray, ...],
    is_candidate: np.ndarray,
    rules: PassageRules,
) -> Iterator[pa.Table]:
    """Verify candidate alignments with uncut words and yield cuts, updating ``is_uncut`` in place."""
    (source_hashes, source_offsets), (row, excerpt, begin, end, origin) = (
        source_words,
        alignments,
    )
    low = origin - rules.reach
    high = origin + np.diff(source_offsets)[excerpt] + rules.reach
    begin = np.maximum(begin, low)
    end = np.min([end, high, np.diff(words.offsets)[row]], axis=0)
    starts = np.maximum(begin - rules.reach, low)
    lengths = np.minimum(end + rules.reach, high) - starts

    base = words.offsets[row]
    source = _ranks(*columns(excerpts, "source"))[excerpt]
    min_origin = origin.min(initial=0)
    origin_hash_rank = _ranks(mix64(np.arange(min_origin, origin.max(initial=0) + 1)))[
        origin - min_origin
    ]
    for wave in _split_into_waves(
        row, _stable_argsort(row, origin_hash_rank, source, begin, end), lengths
    ):
        wave = wave[is_candidate[wave] & (end[wave] > begin[wave])]
        wave = wave[
            _any_within(is_uncut, base[wave] + begin[wave], base[wave] + end[wave])
        ]
        for chunk in split_by_load(lengths[wave], _VERIFY_BATCH_SIZE):
            indices = wave[chunk]
            pos, sizes = starts[indices], lengths[indices]
            doc_segments = _padded(
                words.hashes, words.offsets, row[indices], pos, sizes, 0
            )
            source_segments = _padded(
                source_hashes,
                source_offsets,
                excerpt[indices],
                pos - origin[indices],
                sizes,
                1,
            )
            segment, first, stop = find_similar_spans(
                doc_segments,
                source_segments,
                lengths_to_offsets(sizes),
                rules.shingle_words,
                rules.width,
                rules.similarity,
            )
            indices = indices[segment]
            first = pos[segment] + first
            stop = pos[segment] + stop
            is_uncut[expand_ranges(base[indices] + first, stop - first)] = False
            byte_start = (
                words.starts[base[indices] + first] - texts.offsets[row[indices]]
            )
            byte_end = (
                words.ends[base[indices] + stop - 1] - texts.offsets[row[indices]]
            )
            bounds = dict(first=first, stop=stop, start=byte_start, end=byte_end)
            yield pa.table(
                {
                    "key": batch["key"].take(row[indices]),
                    "source_id": excerpts["source_id"].take(excerpt[indices]),
                    **{
                        name: values.astype(np.int32) for name, values in bounds.items()
                    },
                }
            )


def _any_within(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether ``mask`` is true anywhere in each half-open range. Ranges must be non-empty."""
    run_bounds = run_offsets(mask)
    return mask[starts] | (
        run_bounds[np.searchsorted(run_bounds, starts, "right")] < ends
    )


def _split_into_waves(
    row: np.ndarray, order: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Split each row's alignments, taken in ``order``, into waves that double in size.

    A periodic text has an alignment for every shift, but the first few cut all of it, so the rest
    can be skipped.
    """
    preceding_words = lengths_to_offsets(lengths[order])[:-1]
    row_offsets = run_offsets(row)
    preceding_words -= preceding_words[row_offsets[:-1]].repeat(np.diff(row_offsets))
    wave = np.frexp(preceding_words // _FIRST_WAVE_WORDS)[1]
    by_wave = _stable_argsort(wave)
    return np.split(order[by_wave], run_offsets(wave[by_wave])[1:-1])


def _padded(
    hashes: np.ndarray,
    offsets: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    fill_value: int,
) -> np.ndarray:
    """Extract segments of the texts' hashes, padding out-of-bounds positions with ``fill_value``."""
    segments = hashes.take(expand_ranges(offsets[text] + starts, lengths), mode="clip")
    overrun = offsets[text] + starts + lengths - offsets[text + 1]
    bounds = lengths_to_offsets(lengths)
    left_pad, right_pad = np.clip([-starts, overrun], 0, lengths)
    segments[expand_ranges(bounds[:-1], left_pad)] = segments[
        expand_ranges(bounds[1:] - right_pad, right_pad)
    ] = fill_value
    return segments
