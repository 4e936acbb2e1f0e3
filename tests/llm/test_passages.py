"""Test that passage deduplication removes all exact and nearly all edited repeats, nothing else."""

import re

import numpy as np
import pytest

from linemill.llm import passages as search
from linemill.llm.arrays import mix64
from linemill.llm.corpus import Corpus
from linemill.llm.parcels import BUCKET_BYTES
from linemill.llm.passages import drop_repeated_passages, repeated_passages
from linemill.llm.texts import shingles_of
from linemill.llm.windows import prefilter_alignments, find_similar_spans
from linemill.settings import overridden
from linemill.sinks.workspace import Workspace
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_documents,
    replace_words,
    make_df,
    generate_text,
)
from tests.support import assert_rows, measure_shuffle_bytes


def get_removed_word_indices(text, spans):
    offsets = (match.start() for match in re.finditer(rb"\S+", (text or "").encode()))
    return {
        i for i, offset in enumerate(offsets) if any(a <= offset < b for a, b in spans)
    }


@pytest.mark.usefixtures("any_size")
def test_removes_all_duplicate_passages_and_only_words_near_seen_shingles(spark):
    docs = [(i, text) for i, (_, text) in enumerate(make_edge_case_documents())]
    docs += [
        (1000, "la " * 60),
        (1001, f"{generate_text(11, 60)} " * 9),
        (1002, f"{generate_text(11, 60)} " * 9),
    ]
    actual = {
        row.doc_id: row for row in repeated_passages(make_df(spark, docs)).collect()
    }
    retained_passages, seen_shingles = set(), set()
    for doc_id, text in docs:
        removed = get_removed_word_indices(text, actual[doc_id].spans)
        shingles = brute_force.extract_shingles(brute_force.split_words(text))
        shared_positions = [
            i for i, shingle in enumerate(shingles) if shingle in seen_shingles
        ]
        passages = enumerate(brute_force.extract_passages(text))
        intact = {
            passage for i, passage in passages if removed.isdisjoint(range(i, i + 50))
        }
        assert not intact & retained_passages
        assert removed <= {i + step for i in shared_positions for step in range(7)}
        assert all(source < doc_id for source in actual[doc_id].source_ids)
        assert (
            bool(removed)
            == bool(actual[doc_id].source_ids)
            == (actual[doc_id].text != text)
        )
        seen_shingles.update(shingles)
        retained_passages.update(intact)


def test_detects_edited_passages_but_not_short_or_rewritten_ones(spark):
    def make_variants(passage):
        words = passage.split()
        return {
            "replaced": replace_words(passage, 30),
            "inserted": " ".join([*words[:30], "extra", *words[30:]]),
            "deleted": " ".join(words[:30] + words[31:]),
            "fifty": " ".join(words[:50]),
            "short": " ".join(words[:49]),
            "rewritten": replace_words(passage, *range(5, 60, 12)),
        }

    kinds = list(make_variants(generate_text(0, 60))) * 20
    docs = []
    for i, kind in enumerate(kinds):
        passage = generate_text(i, 60)
        docs.append(
            (
                i,
                f"{generate_text(1000 + i, 40)} {passage} {generate_text(2000 + i, 40)}",
            )
        )
        docs.append(
            (i + 500, f"{generate_text(3000 + i, 9)} {make_variants(passage)[kind]}")
        )
    spans = dict(
        repeated_passages(make_df(spark, docs)).select("doc_id", "spans").collect()
    )
    detected = [kinds[doc_id - 500] for doc_id in spans if spans[doc_id]]
    assert not any(spans[i] for i in range(len(kinds)))
    assert set(detected) == {"replaced", "inserted", "deleted", "fifty"}
    assert detected.count("fifty") == 20 and len(detected) >= 78


def test_detects_duplicates_with_clustered_or_boundary_edits(spark):
    edits = [
        (60, 29, 30, 31),
        (80, 39, 40, 41),
        (90, 42, 43, 44, 45, 46),
        (52, 2),
        (52, 49),
    ]
    docs = []
    for seed, (length, *positions) in enumerate(edits * 20):
        docs += [
            (seed, generate_text(seed, length)),
            (seed + 100, replace_words(generate_text(seed, length), *positions)),
        ]
    trimmed = (
        repeated_passages(make_df(spark, docs)).filter("size(spans) > 0").collect()
    )
    assert all(
        row.source_ids == [row.doc_id - 100] and row.text == "" for row in trimmed
    )
    detected = [edits[row.doc_id % len(edits)] for row in trimmed]
    assert all(detected.count(edit) >= 19 for edit in edits)


def test_earlier_similar_passage_does_not_mask_exact_duplicate(spark):
    docs, expected = [], []
    for seed in range(20):
        passage = generate_text(seed, 52)
        docs.append((seed, replace_words(passage, 0, 1, 50, 51)))
        docs += [(seed + 100, passage), (seed + 200, passage)]
        expected.append((seed + 200, [seed + 100]))
    trimmed = (
        repeated_passages(make_df(spark, docs)).filter("size(spans) > 0").collect()
    )
    assert sorted((row.doc_id, row.source_ids) for row in trimmed) == expected
    assert all(len(row.text.split()) <= 52 - 50 for row in trimmed)


def test_earlier_partial_quotes_do_not_mask_near_duplicate(spark):
    texts = ["la " * 55, "la " * 400]
    for seed, (length, quote_len, n_quotes) in enumerate(
        [(60, 45, 1), (90, 55, 1), (60, 43, 25)] * 3
    ):
        words = generate_text(seed, length).split()
        for quote in [words[:quote_len], words[-quote_len:]] * n_quotes:
            padding = [f"{side}{len(texts)} " * 20 for side in "ab"]
            texts.append(f"{' '.join(quote)} ".join(padding))
        texts += [" ".join(words), replace_words(" ".join(words), 30)]
    actual = (
        repeated_passages(make_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    for i, (text, row) in enumerate(zip(texts, actual, strict=True)):
        assert get_removed_word_indices(
            text, row.spans
        ) == brute_force.find_near_duplicate_words(text, texts[:i])


def test_lowest_id_keeps_passage_and_emptied_rows_are_dropped(spark):
    passage = generate_text(1, 55)
    duplicate_text = generate_text(2, 55)
    rows = [(None, f"é {passage}"), (5, f"a\n{passage}\nb"), (2, passage)]
    docs = make_df(
        spark, [*rows, (3, duplicate_text), (3, duplicate_text), (4, None), (6, " ")]
    )
    deduped = drop_repeated_passages(docs)
    assert deduped.columns == docs.columns
    expected = [
        (None, "é "),
        (5, "a\n\nb"),
        (2, passage),
        (3, duplicate_text),
        (4, None),
        (6, " "),
    ]
    assert_rows(deduped.select("doc_id", "text"), expected)


def test_long_texts_with_below_threshold_overlap_are_not_shuffled_per_pair(spark):
    # Two synthetic notices, each just below the minimum passage length.
    notices = " {} ".join(
        " ".join(f"{prefix}{i}" for i in range(47)) for prefix in "xy"
    )
    bodies = [" ".join(f"d{doc}w{i}" for i in range(1500)) for doc in range(120)]
    rows = [(doc, notices.format(text)) for doc, text in enumerate(bodies)]

    def assert_unchanged():
        assert_rows(
            drop_repeated_passages(make_df(spark, rows)).select("doc_id", "text"), rows
        )

    assert measure_shuffle_bytes(spark, assert_unchanged) < 10 * sum(
        len(text) for _, text in rows
    )


def test_shuffles_only_required_sources_and_only_words_near_a_match(spark, monkeypatch):
    # A synthetic shared footer, and a notice that reaches passage length only with the footer.
    footer = " ".join(f"f{i}" for i in range(14))
    notice, banner = (" ".join(f"{prefix}{i}" for i in range(47)) for prefix in "nb")
    bodies = [" ".join(f"d{doc}w{i}" for i in range(2000)) for doc in range(22)]
    texts = [f"{bodies[doc]} {banner} {footer}" for doc in range(20)]
    texts += [f"{bodies[20]} {notice}", f"{bodies[21]} {notice} {footer}"]
    shuffled = []
    original_map_texts = search.map_texts

    def spy_map_texts(*args):
        df = original_map_texts(*args)
        if "buckets" in df.columns:
            shuffled.extend(df.select("source", "size").collect())
        return df

    monkeypatch.setattr(search, "map_texts", spy_map_texts)
    rules = search.PassageRules(votes=1)
    actual = repeated_passages(make_df(spark, list(enumerate(texts))), rules)
    expected = [
        f"{bodies[doc]} " if 0 < doc < 20 else text for doc, text in enumerate(texts)
    ]
    assert_rows(actual.select("doc_id", "text"), list(enumerate(expected)))
    assert [row.source for row in shuffled] == [20]
    assert shuffled[0].size < len(texts[20]) / 10


def test_shared_passage_is_not_materialized_per_shingle(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(3000))
    row_counts, original_save = [], Workspace.save

    def spy_save(workspace, df):
        table = original_save(workspace, df)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(Workspace, "save", spy_save)
    actual = repeated_passages(
        make_df(spark, [(doc, f"d{doc} {passage}") for doc in range(3)])
    )
    assert_rows(
        actual.select("doc_id", "text"), [(0, f"d0 {passage}"), (1, "d1 "), (2, "d2 ")]
    )
    assert max(row_counts) < 3 * 3000 / 2


@pytest.fixture
def saved_rows(monkeypatch):
    """Record the row count of each intermediate table as it is saved."""
    row_counts, original_save = [], Workspace.save

    def spy_save(workspace, df):
        table = original_save(workspace, df)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(Workspace, "save", spy_save)
    return row_counts


def test_repeated_phrase_is_not_materialized_per_occurrence(spark, saved_rows):
    # Synthetic spam: a single phrase repeated many times.
    spam = " ".join(["p q r"] * 400)
    actual = repeated_passages(
        make_df(spark, [(doc, f"d{doc} {spam}") for doc in range(3)])
    )
    assert_rows(
        actual.select("doc_id", "text"), [(0, f"d0 {spam}"), (1, "d1 "), (2, "d2 ")]
    )
    assert max(saved_rows) < 400


def test_shared_passage_is_not_materialized_per_window(spark, saved_rows):
    passage = " ".join(f"w{i}" for i in range(3000))
    actual = repeated_passages(
        make_df(spark, [(doc, f"d{doc} {passage}") for doc in range(3)])
    )
    assert_rows(
        actual.select("doc_id", "text"), [(0, f"d0 {passage}"), (1, "d1 "), (2, "d2 ")]
    )
    assert max(saved_rows) < 30


def test_candidate_source_is_not_joined_once_per_requesting_bucket(spark, monkeypatch):
    # A synthetic notice one word below the minimum passage length.
    notice = " ".join(f"n{i}" for i in range(49))
    rows = [(doc, f"a{doc} {notice} z{doc}") for doc in range(30)]
    docs = make_df(spark, rows)
    join_row_counts = []
    original_join = type(docs).join

    def spy_join(left, right, on, *how):
        joined = original_join(left, right, on, *how)
        if "mark" in on:
            join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(type(docs), "join", spy_join)
    with overridden(spark, {"spark.sql.shuffle.partitions": 24}):
        assert_rows(drop_repeated_passages(docs).select("doc_id", "text"), rows)
    assert max(join_row_counts) <= len(rows) * len(
        brute_force.extract_shingles(notice.split())
    )


def test_shuffle_larger_than_corpus_is_batched_without_changing_results(
    spark, monkeypatch
):
    texts = []
    for seed in range(6):
        words = generate_text(seed, 60).split()
        texts += [
            f"{generate_text(100 + seed, 20)} {' '.join(words[:45])} {generate_text(200 + seed, 20)}"
        ]
        texts += [
            f"{generate_text(300 + seed, 20)} {' '.join(words[15:])} {generate_text(400 + seed, 20)}"
        ]
        texts += [" ".join(words), f"again {' '.join(words)}"]
    batch_counts = []
    original_split = search._instalments

    def force_two_batches(corpus, number, total_bytes):
        with overridden(spark, {BUCKET_BYTES: 1}):
            batches = original_split(
                Corpus(corpus.rows, total_bytes // 2 + 1), number, total_bytes
            )
        batch_counts.append(len(batches))
        return batches

    monkeypatch.setattr(search, "_instalments", force_two_batches)
    actual = (
        repeated_passages(make_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert batch_counts == [2, 2]
    for i, (text, row) in enumerate(zip(texts, actual, strict=True)):
        assert get_removed_word_indices(
            text, row.spans
        ) == brute_force.find_near_duplicate_words(text, texts[:i])


def test_prefilter_prunes_all_alignments_of_periodic_texts_only_if_none_match():
    rng, outcomes = np.random.default_rng(0), []
    for _ in range(150):
        target, source = (
            mix64(rng.integers(0, 7, 4)).repeat(
                rng.choice([1, 3, 20, 30, 46, 48, 60], 4)
            )
            for _ in range(2)
        )
        if len(target) < 50:
            continue
        padded = np.pad(source, len(target) + 45, constant_values=1)
        source_windows = np.lib.stride_tricks.sliding_window_view(
            padded, len(target) + 90
        )
        segments = (
            np.tile(np.pad(target, 45), len(source_windows)),
            source_windows.ravel(),
        )
        offsets = np.arange(len(source_windows) + 1) * source_windows.shape[1]
        has_match = len(find_similar_spans(*segments, offsets, 5, 46, 0.75)[0]) > 0

        sides = [(words, np.array([0, len(words)])) for words in (target, source)]
        sides = [(*side, *shingles_of(*side, 5)) for side in sides]
        zeros = np.zeros(len(source_windows), np.int64)
        alignments = (
            zeros,
            zeros,
            zeros,
            zeros + len(target),
            np.arange(len(source_windows)),
        )
        outcomes.append(
            (has_match, prefilter_alignments(*sides, alignments, 5, 46, 0.75).any())
        )
    assert (True, False) not in outcomes and (True, True) in outcomes
    assert outcomes.count((False, False)) > 3 * outcomes.count((False, True))
